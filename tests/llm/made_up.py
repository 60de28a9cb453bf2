"""Helpers for building test documents. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.types import LongType

from tallyhouse.schemas import STRING, make_schema
from tests.made_up import create_df

DOCUMENTS_SCHEMA = make_schema(
    doc_id=LongType(), text=STRING, lang=STRING, source=STRING, n_chars=LongType()
)
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "kept",
    "spans",
    "size",
    "count",
    "digest",
    "lines",
    "hash",
    "block",
    "score",
    "a.b",
)


def random_text(seed: int, num_words: int) -> str:
    """Generate random words that are unlikely to repeat within a text or across seeds."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(4, 8)))
        for _ in range(num_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Alter the words at the given positions by appending an "x"."""
    return " ".join(
        f"{word}x" if position in positions else word
        for position, word in enumerate(text.split(" "))
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "en",
    source: str | None = "web",
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": text and len(text) or 0,
    }


def create_documents_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return create_df(spark, rows, DOCUMENTS_SCHEMA)


def documents_from_texts(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return create_documents_df(
        spark, [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: create_map(lit("own"), lit(name)) for name in CONFLICTING_COLUMN_NAMES}
    )


def collect_by_doc_id(result: DataFrame) -> dict:
    return {row.doc_id: row for row in result.collect()}


def count_id_text_pairs(rows) -> Counter:
    return Counter((row["doc_id"], row["text"]) for row in rows)


def assert_columns_preserved(result: DataFrame, docs: DataFrame, rows: list) -> None:
    assert result.dtypes == docs.dtypes
    assert all(
        row[name] == {"own": name} for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


# Covers nulls, empty and very long texts, duplicate rows, and different texts with the same ID.
EDGE_CASE_ROWS = [
    make_document(1, None),
    make_document(2, ""),
    make_document(3, " \t\r\n\x0b\x0c "),
    make_document(4, random_text(4, 40), lang=None, source=None),
    make_document(None, random_text(5, 40)),
    make_document(None, random_text(6, 40)),
    make_document(None, None, None, None),
    make_document(7, random_text(7, 40)),
    make_document(7, random_text(7, 40)),
    make_document(7, random_text(8, 40)),
    make_document(9, random_text(9, 60_000)),
    make_document(10, "z" * 200_000),
    make_document(
        -11,
        "Ünï\u0301code\u00a0\U0001d518 \U0001f600 ΣΑΣ İ 漢字\x00\x1c\u2028 <|endoftext|>it's\n\n",
    ),
    make_document(2**62, "12345 !!! ..."),
]
