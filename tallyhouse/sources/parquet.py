"""Parquet readers and writers with the settings shared by all of the library's tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sources import files

# Values in these columns rarely repeat. Attempting to dictionary-encode them takes a third of the write time.
_HIGH_CARDINALITY_COLUMNS = (
    "transaction_id",
    "raw_id",
    "order_id",
    "message_id",
    "changed_at",
    "received_at",
    "unit_price",
    "unit_cost",
    "revenue",
    "reported_revenue",
    "cost",
    "profit",
)


def read(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet file or directory, failing fast if it is missing. The schema is inferred unless provided."""
    files.require_exists(spark, path)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(files.literal(path))


def read_files(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read exactly the given Parquet files. `paths` may be empty."""
    return spark.read.schema(schema).parquet(*map(files.literal, paths))


def writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer with dictionary encoding disabled for high-cardinality columns."""
    high_cardinality_columns = [
        name for name in df.columns if name in _HIGH_CARDINALITY_COLUMNS
    ]
    return df.write.options(
        **{
            f"parquet.enable.dictionary#{name}": False
            for name in high_cardinality_columns
        }
    )
