"""Load, materialize and publish the cleaned sales for a data directory.

An application that serves many views calls `load_sales` at startup. Subsequent jobs then read the
materialized table instead of cleaning the data again. A standalone job avoids the cost of writing
a table that would not be reused: it cleans on the fly, and only the columns that it needs.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from tallyhouse.curation.cleaning import curate
from tallyhouse.curation.rules import STANDARD_RULES, ValidationRules
from tallyhouse.operators.sizes import estimated_bytes
from tallyhouse.schemas import (
    CLEANED_SALES_SCHEMA,
    RAW_SALES_SCHEMA,
    SALES_COLUMNS,
    enforce_schema,
)
from tallyhouse.session import get_broadcast_threshold
from tallyhouse.sources import files, parquet, published, tables
from tallyhouse.sources.csv_files import read_sales_csv
from tallyhouse.sources.scratch import materialize, new_scratch_path

log = logging.getLogger(__name__)

PARTITION_COLUMNS = ("region", "category")

_EXPORTED_COLUMNS = (
    "transaction_id",
    "order_date",
    "region",
    "category",
    "product_name",
    "customer_name",
    "quantity",
    "unit_price",
    "discount",
    "revenue",
    "profit",
    "reported_revenue",
)


@dataclass(frozen=True)
class MaterializedSales:
    """A cleaned sales table in shared scratch storage, valid for the lifetime of the Spark application."""

    path: str
    records: int
    listed: DataFrame

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the table as a plain Parquet scan, so views benefit from predicate pushdown and column pruning."""
        return (
            self.listed
            if spark is self.listed.sparkSession
            else _read_materialized_sales(spark, self.path)
        )


# Maps (application id, source path) to (source fingerprint at load time, materialized table).
_sales_cache: dict[tuple[str, str], tuple[tuple, MaterializedSales]] = {}


def materialize_sales(sales: DataFrame) -> MaterializedSales:
    """Write cleaned sales to Parquet for reuse, and count the result to verify that it is readable.

    The table is partitioned by month, unless it is so small that partitioning would only add a shuffle and small files.
    """
    spark = sales.sparkSession
    path = new_scratch_path(spark, "sales")
    if estimated_bytes(sales) > get_broadcast_threshold(spark):
        parquet.writer(sales.hint("rebalance", "year_month")).parquet(
            path, partitionBy="year_month"
        )
    else:
        parquet.writer(sales).parquet(path)
    stored_df = _read_materialized_sales(spark, path)
    materialized = MaterializedSales(path, stored_df.count(), stored_df)
    log.info("Cleaned sales are ready: %d records processed", materialized.records)
    return materialized


def clean_exports(
    spark: SparkSession,
    source: str,
    rules: ValidationRules = STANDARD_RULES,
    extra_df: DataFrame | None = None,
) -> DataFrame:
    """Clean CSV exports together with any raw lines in `extra_df`, deduplicating ids across all inputs.

    The exports are parsed once and staged as Parquet, so that only lines with duplicate ids need to be shuffled.
    Staging is not worth the cost for small exports with no `extra_df`, so it is skipped for those.
    """
    lines = read_sales_csv(spark, source, every_line=False)
    if extra_df is None and estimated_bytes(lines) <= get_broadcast_threshold(spark):
        return curate(lines, rules, single_scan=True)
    staging_path = new_scratch_path(spark, "parsed-exports")
    parquet.writer(lines).parquet(staging_path)
    staged_df = parquet.read(spark, staging_path, lines.schema)
    return curate(
        (
            staged_df
            if extra_df is None
            else staged_df.unionByName(enforce_schema(extra_df, RAW_SALES_SCHEMA))
        ),
        rules,
    )


def load_exports(
    spark: SparkSession, source: str, rules: ValidationRules = STANDARD_RULES
) -> MaterializedSales:
    """Clean and materialize CSV exports at startup. Fails fast if the source is missing."""
    return materialize_sales(clean_exports(spark, source, rules))


def load_sales(spark: SparkSession, data_dir: str) -> MaterializedSales:
    """Clean and materialize `raw_transactions` at startup, caching the result until the source files change."""
    app_id, source = _cache_key(spark, data_dir)
    fingerprint = files.fingerprint(spark, source)
    materialized = materialize_sales(_clean_raw_transactions(spark, data_dir))
    _sales_cache[app_id, source] = fingerprint, materialized
    return materialized


def get_cleaned_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales table that all views read: from the cache if `data_dir` is loaded, otherwise cleaned on the fly."""
    cached = _get_cached_sales(spark, data_dir)
    return cached.read(spark) if cached else _clean_raw_transactions(spark, data_dir)


def get_materialized_subset(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str],
    condition: Column | str = "true",
) -> DataFrame:
    """Return a subset of the cleaned sales that a job can read repeatedly without rerunning the cleaning."""
    return checkpoint_unless_materialized(
        get_cleaned_sales(spark, data_dir).filter(condition).selectExpr(*columns),
        data_dir,
    )


def checkpoint_unless_materialized(subset_df: DataFrame, data_dir: str) -> DataFrame:
    """Checkpoint a subset of `get_cleaned_sales`, unless the table is already materialized and cheap to reread."""
    return (
        subset_df
        if _get_cached_sales(subset_df.sparkSession, data_dir)
        else materialize(subset_df)
    )


def to_client_records(
    sales: DataFrame, before: Sequence[str] = (), after: Sequence[str] = ()
) -> DataFrame:
    """Select the client-facing sales columns, with optional extra columns `before` and `after` them."""
    return sales.selectExpr(*before, *SALES_COLUMNS, *after)


def publish_sales(sales: DataFrame, output: str) -> int:
    """Overwrite `output` with the cleaned sales, partitioned by region and category, and return the row count."""
    row_count = published.write_partitioned(sales, output, PARTITION_COLUMNS)
    log.info("Published %d sales lines to %s", row_count, output)
    return row_count


def read_published_sales(
    spark: SparkSession, path: str, **only: str | list[Column]
) -> DataFrame:
    """Read published sales for use in any view. Pass `region=` or `category=` to read only the matching partitions."""
    return published.read_partitioned(
        spark, path, CLEANED_SALES_SCHEMA, PARTITION_COLUMNS, **only
    )


def export_sales(sales: DataFrame, output: str) -> DataFrame:
    """Overwrite `output` with one JSON object per sales line, then read back and return the records."""
    return published.write_json(sales.select(*_EXPORTED_COLUMNS), output)


def _read_materialized_sales(spark: SparkSession, path: str) -> DataFrame:
    return parquet.read(spark, path, CLEANED_SALES_SCHEMA).select(
        *CLEANED_SALES_SCHEMA.names
    )


def _clean_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    is_csv = tables.find_csv_path(spark, data_dir, "raw_transactions") is not None
    return curate(
        tables.raw_transactions(spark, data_dir, every_line=False), single_scan=is_csv
    )


def _cache_key(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    source = tables.find_csv_path(
        spark, data_dir, "raw_transactions"
    ) or tables.table_path(data_dir, "raw_transactions")
    return spark.sparkContext.applicationId, source


def _get_cached_sales(spark: SparkSession, data_dir: str) -> MaterializedSales | None:
    """Return the cached table for `data_dir`, or None if it is missing or its source has changed."""
    app_id, source = _cache_key(spark, data_dir)
    fingerprint, cached = _sales_cache.get((app_id, source), (None, None))
    if (
        cached
        and files.exists(spark, cached.path)
        and fingerprint == files.fingerprint(spark, source)
    ):
        return cached
    return None
