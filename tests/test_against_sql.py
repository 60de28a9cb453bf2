"""Tests that every job with an exact result matches its reference SQL on typical, edge-case and empty tables."""

import re
from contextlib import nullcontext

import pytest

from tallyhouse.catalog import JOBS
from tallyhouse.plain_sql import load_statements
from tests.made_up import generate_edge_case_tables, write_tables
from tests.support import (
    assert_matches_sql,
    executed_plans,
    like_large_data,
    run_concurrently,
)

SQL_STATEMENTS = load_statements()


@pytest.fixture(scope="module", params=["usual", "odd", "odd-as-if-large", "empty"])
def tables(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def row_counts(request, spark, tables, tmp_path_factory):
    """Validate each selected job against its reference SQL, if any, and return row count futures by job name.

    The "usual" tables are loaded once for all jobs. Otherwise, each job gets its own copy and cleans it on the fly.
    """
    shared_dir = request.getfixturevalue("medium_dir") if tables == "usual" else None
    root = tmp_path_factory.mktemp(tables)
    rows_by_table = generate_edge_case_tables() if tables.startswith("odd") else {}

    def validate_job(name: str) -> int:
        data_dir = shared_dir or write_tables(root / name, **rows_by_table)
        result = JOBS[name](spark, data_dir)
        return (
            assert_matches_sql(result, SQL_STATEMENTS[name], data_dir)
            if name in SQL_STATEMENTS
            else len(result.collect())
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with (
        like_large_data(spark) if tables == "odd-as-if-large" else nullcontext()
    ), executed_plans(spark) as plans:
        futures = run_concurrently(
            validate_job,
            [case["name"] for case in selected_cases if case["tables"] == tables],
        )
    assert [
        plan
        for plan in plans
        if re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    ] == []
    return futures


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(row_counts, tables, name):
    row_count = row_counts[name].result()
    if tables != "empty":
        assert row_count > 0
    elif name not in SQL_STATEMENTS:
        assert row_count == 0
