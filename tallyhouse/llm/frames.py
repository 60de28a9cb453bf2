"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import pickle
from collections.abc import Callable

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    length,
    lit,
    struct,
    transform,
    xxhash64,
)

from tallyhouse.sources import parquet
from tallyhouse.sources.scratch import new_scratch_path

# Packed rows are large and already compressed, so writers and readers should buffer only a few at a time.
_PACKED_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
    "parquet.block.size": 4 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to shared scratch storage and read it back, so that it survives executor loss."""
    return materialize_to_parquet(df, new_scratch_path(df.sparkSession, label))


def materialize_to_parquet(df: DataFrame, path: str, **options: object) -> DataFrame:
    """Write `df` to a new directory with the given Parquet writer options and read it back."""
    df.write.options(**options).parquet(path)
    return parquet.read(df.sparkSession, path, df.schema)


def materialize_packed(df: DataFrame, path: str) -> DataFrame:
    """Call `materialize_to_parquet` with options tuned for rows that each hold many compressed values."""
    return materialize_to_parquet(df, path, **_PACKED_PARQUET_OPTIONS)


def broadcast_with_code(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size along with its class definition, which a regular broadcast omits."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit("")).alias("text")


def row_key(*extra_columns: str) -> Column:
    """Build a join `key` from `doc_id` and a content hash.

    The key distinguishes documents with null or duplicate IDs, and spreads copies of a text across partitions.
    """
    return struct("doc_id", xxhash64("text", *extra_columns).alias("content")).alias(
        "key"
    )


def pack_row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with an operator's intermediate columns."""
    return struct("*").alias("row")


def unpack_row_with_text(df: DataFrame, text: Column) -> DataFrame:
    """Unpack the `row` struct, replacing its text and recomputing `n_chars` if present."""
    row = col("row").withField("text", col("text"))
    if "n_chars" in df.schema["row"].dataType.names:
        row = row.withField("n_chars", length("text").cast("long"))
    return df.select("row", text.alias("text")).select(row.alias("row")).select("row.*")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if it is referenced repeatedly or inside lambdas."""
    return transform(array(value), body)[0]
