"""Streaming jobs over the `transaction_feed` table in a data directory.

Each job processes all available messages and returns its main table. Rerunning with the same `output`
resumes from the checkpoint; if `output` is omitted, the store is created in scratch space.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.curation.sales import get_cleaned_sales, to_client_records
from tallyhouse.functions.numbers import cast_decimals_to_double
from tallyhouse.sources.store import Store, open_store
from tallyhouse.sources.tables import table_path
from tallyhouse.streaming import steps
from tallyhouse.streaming.feed import BatchHandler, process_available_messages


def stream_curate_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate, clean and enrich valid messages. Invalid messages go to the `quarantine` table."""
    store = _process_transaction_feed(
        data_dir, open_store(spark, output), steps.curate_messages
    )
    return to_client_records(
        store.read(steps.MESSAGES_TABLE), before=("message_id", "changed_at")
    )


def stream_current_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the latest valid version of each transaction in the feed, regardless of arrival order."""
    current_df = _process_transaction_feed(
        data_dir, open_store(spark, output), steps.track_current_sales
    ).read(steps.CURRENT_SALES_TABLE)
    return cast_decimals_to_double(
        current_df.select(
            "transaction_id",
            "message_id",
            "changed_at",
            "versions",
            *steps.CURRENT_SALES_COLUMNS,
        )
    )


def stream_revenue_trend(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the dashboard's monthly trend, seeded from batch sales and updated with new sales and corrections."""
    store = open_store(spark, output)
    if steps.TREND_TABLE not in store:
        steps.seed_trend(store, get_cleaned_sales(spark, data_dir))
    return cast_decimals_to_double(
        _process_transaction_feed(data_dir, store, steps.track_trend).read(
            steps.TREND_TABLE
        )
    )


def stream_hourly_status(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate message counts and revenue by event-time hour and status, excluding very late messages."""
    return cast_decimals_to_double(
        _process_transaction_feed(
            data_dir, open_store(spark, output), steps.count_hourly_statuses
        ).read(steps.HOURLY_STATUS_TABLE)
    )


def stream_customer_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate the feed's orders, revenue and profit by customer, with all corrections applied."""
    return cast_decimals_to_double(
        _process_transaction_feed(
            data_dir, open_store(spark, output), steps.track_customers
        ).read(steps.CUSTOMERS_TABLE)
    )


def stream_feed_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return daily metrics for monitoring the feed: replays, invalid messages, revenue mismatches and delays."""
    return _process_transaction_feed(
        data_dir, open_store(spark, output), steps.watch_health
    ).read(steps.FEED_HEALTH_TABLE)


def stream_return_matching(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match each return to its original sale, if present in the feed, and compute the time between them."""
    return cast_decimals_to_double(
        _process_transaction_feed(
            data_dir, open_store(spark, output), steps.match_returns
        ).read(steps.RETURNS_TABLE)
    )


def _process_transaction_feed(
    data_dir: str, store: Store, handler: BatchHandler
) -> Store:
    return process_available_messages(
        table_path(data_dir, "transaction_feed"), store, handler
    )
