"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> list[dict]:
    """Read the documents in `corpus_dir` without using Spark."""
    return pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return `EDGE_CASE_ROWS` with extra columns whose names collide with the operators' internal columns."""
    return with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_documents_df(spark, [])
