"""Maintenance jobs that run against a data directory.

Each job operates on the store at `output`, first initializing it from the cleaned sales if it is new. If
`output` is omitted, the store is created in scratch space.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.curation.rules import STANDARD_RULES, ValidationRules
from tallyhouse.curation.sales import get_cleaned_sales, to_client_records
from tallyhouse.functions.dates import parse_date_argument
from tallyhouse.functions.money import total
from tallyhouse.functions.numbers import cast_decimals_to_double
from tallyhouse.maintenance import backfill, daily_totals, history, merging
from tallyhouse.operators.grouping import aggregate
from tallyhouse.sources.store import open_store
from tallyhouse.sources.tables import raw_transactions, transaction_feed

RULES_WITH_GOVERNMENT = replace(
    STANDARD_RULES, segments=(*STANDARD_RULES.segments, "Government")
)


def merge_feed_into_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed into the stored sales and return all rows; `message_id` is null for unchanged rows."""
    store = open_store(spark, output)
    if not merging.has_sales(store):
        merging.initialize_sales_store(store, get_cleaned_sales(spark, data_dir))
    merging.merge_feed(store, transaction_feed(spark, data_dir))
    return to_client_records(merging.read_current_sales(store), after=("message_id",))


def refresh_daily_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the feed to the stored daily totals and return them with each group's revenue change."""
    store = open_store(spark, output)
    if daily_totals.DAILY_TOTALS_TABLE not in store:
        daily_totals.build(store, get_cleaned_sales(spark, data_dir))
    return cast_decimals_to_double(
        daily_totals.refresh(store, transaction_feed(spark, data_dir))
    )


def backfill_months(
    spark: SparkSession,
    data_dir: str,
    first_month: str = "2025-01",
    last_month: str = "2025-06",
    rules: ValidationRules = RULES_WITH_GOVERNMENT,
    output: str | None = None,
) -> DataFrame:
    """Backfill a range of months using `rules`, and return every month's row count, revenue and rows added."""
    store = open_store(spark, output)
    if backfill.MONTHLY_SALES_TABLE not in store:
        backfill.write_monthly_partitions(store, get_cleaned_sales(spark, data_dir))
    before_df = aggregate(
        store.read(backfill.MONTHLY_SALES_TABLE), ["year_month"], rows_before="count(*)"
    )
    backfill.rebuild_months(
        store, raw_transactions(spark, data_dir), first_month, last_month, rules
    )
    rebuilt_df = store.read(backfill.MONTHLY_SALES_TABLE)
    after_df = aggregate(
        rebuilt_df, ["year_month"], row_count="count(*)", revenue=total("revenue")
    )
    comparison_df = after_df.join(before_df, "year_month", "left")
    return comparison_df.selectExpr(
        *after_df.columns, "row_count - coalesce(rows_before, 0) AS rows_added"
    )


def transaction_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add the feed to the history table and return every transaction version with its validity period."""
    store = open_store(spark, output)
    history.record_versions(store, transaction_feed(spark, data_dir))
    return store.read(history.HISTORY_TABLE)


def revenue_restatements(
    spark: SparkSession,
    data_dir: str,
    as_of: date | str = "2026-02-01",
    output: str | None = None,
) -> DataFrame:
    """Compare monthly totals at the start of the UTC day `as_of` with their current values."""
    as_of_timestamp = datetime.combine(parse_date_argument(as_of), time(), UTC)
    return history.restatements(
        get_cleaned_sales(spark, data_dir),
        transaction_history(spark, data_dir, output),
        as_of_timestamp,
    )
