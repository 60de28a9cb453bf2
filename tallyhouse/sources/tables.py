"""Readers for input tables, each stored in the data directory as a `<name>.parquet` file or directory.

The sales export and the ledger may be provided as `<name>.csv` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schemas import (
    FEED_SCHEMA,
    RAW_LEDGER_SCHEMA,
    RAW_SALES_SCHEMA,
    enforce_schema,
)
from tallyhouse.sources import files, parquet
from tallyhouse.sources.csv_files import read_csv_cells, read_sales_csv
from tallyhouse.sources.published import check_no_path_overlap
from tallyhouse.sources.scratch import new_scratch_path


def table_path(data_dir: str, name: str) -> str:
    """Return a table's Parquet path in the data directory."""
    return f"{data_dir}/{name}.parquet"


def find_csv_path(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Return a table's CSV path if it exists only as CSV, otherwise None."""
    path = f"{data_dir}/{name}.csv"
    return (
        path
        if not files.exists(spark, table_path(data_dir, name))
        and files.exists(spark, path)
        else None
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return parquet.read(spark, table_path(data_dir, name))


def raw_transactions(
    spark: SparkSession, data_dir: str, *, every_line: bool = True
) -> DataFrame:
    """Read the raw sales export and enforce its 21-column schema. See `read_sales_csv` for `every_line`."""
    if csv_path := find_csv_path(spark, data_dir, "raw_transactions"):
        return read_sales_csv(spark, csv_path, every_line=every_line)
    return enforce_schema(
        read_table(spark, data_dir, "raw_transactions"), RAW_SALES_SCHEMA
    )


def transaction_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed messages, which contain new sales and full-row updates to earlier ones."""
    return enforce_schema(read_table(spark, data_dir, "transaction_feed"), FEED_SCHEMA)


def ledger_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw, unparsed entries of the ledger, a second source of sales."""
    csv_path = find_csv_path(spark, data_dir, "ledger_entries")
    return enforce_schema(
        (
            read_csv_cells(spark, csv_path)
            if csv_path
            else read_table(spark, data_dir, "ledger_entries")
        ),
        RAW_LEDGER_SCHEMA,
    )


def resolve_output_path(spark: SparkSession, data_dir: str, output: str | None) -> str:
    """Return a path to overwrite: `output`, which must not overlap the inputs, or a scratch path if it is None."""
    if output is None:
        return new_scratch_path(spark, "published")
    check_no_path_overlap(spark, data_dir, output)
    return output
