"""Micro-batch handlers for the streaming jobs.

Each step writes only the rows affected by its batch. The resulting tables are independent of message
order and batch boundaries. Each stream requires its own table store, which it may share with
batch jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyhouse.curation.cleaning import (
    normalize_and_validate,
    enrich,
    clean_and_filter_lines,
    with_rejection_reason,
)
from tallyhouse.functions import dates
from tallyhouse.functions.money import decimal_total, total
from tallyhouse.maintenance.merging import (
    VERSION_COLUMNS,
    MergeResult,
    merge_messages,
    seed_sales,
)
from tallyhouse.maintenance.totals import AMOUNT_DELTAS, add_to_totals
from tallyhouse.operators.grouping import aggregate
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import max_row_per_key, min_row_per_key
from tallyhouse.schemas import ENVELOPE_SCHEMA
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import DELETED_COLUMN, Store
from tallyhouse.streaming.feed import (
    LOG_PARTITION_COLUMNS,
    deduplicate_messages,
    append_new_messages,
)

# Tables maintained by the streaming jobs.
MESSAGES_TABLE = "messages"
QUARANTINE_TABLE = "quarantine"
LATE_MESSAGES_TABLE = "late_messages"
CURRENT_SALES_TABLE = "current_sales"
TREND_LINES_TABLE = "trend_lines"
TREND_TABLE = "trend"
HOURLY_STATUS_TABLE = "hourly_status"
CUSTOMER_LINES_TABLE = "customer_lines"
CUSTOMER_DAYS_TABLE = "customer_days"
CUSTOMERS_TABLE = "customers"
FEED_HEALTH_TABLE = "feed_health"
RETURN_EVENTS_TABLE = "return_events"
RETURNS_TABLE = "returns"

LATE_AFTER_HOURS = 24
RETURN_WINDOW_DAYS = 30
CURRENT_SALES_COLUMNS = (
    "order_date",
    "customer_id",
    "product_id",
    "order_status",
    "quantity",
    "revenue",
    "profit",
)


def curate_messages(store: Store, batch: DataFrame) -> None:
    """Deduplicate the batch, then append cleaned rows to `messages` and raw rejected rows, with a reason, to `quarantine`."""
    new_messages = materialize(
        deduplicate_messages(store, batch, MESSAGES_TABLE, QUARANTINE_TABLE)
    )
    store.append(
        MESSAGES_TABLE, clean_and_filter_lines(new_messages), LOG_PARTITION_COLUMNS
    )
    store.append(
        QUARANTINE_TABLE,
        with_rejection_reason(new_messages).filter("reason IS NOT NULL"),
        LOG_PARTITION_COLUMNS,
    )


def track_current_sales(store: Store, batch: DataFrame) -> None:
    """Upsert each transaction's latest valid version and version count into `current_sales`."""
    new_messages = append_new_messages(
        store,
        MESSAGES_TABLE,
        _select_valid_messages(batch, "transaction_id", *CURRENT_SALES_COLUMNS),
    )
    versions = new_messages.selectExpr(
        "transaction_id", *VERSION_COLUMNS, *CURRENT_SALES_COLUMNS, "1L AS versions"
    )
    if CURRENT_SALES_TABLE in store:
        versions = versions.unionByName(
            store.read(
                CURRENT_SALES_TABLE, matching=new_messages.select("transaction_id")
            )
        )
    latest = max_row_per_key(
        versions, "transaction_id", F.sum("versions").alias("all_versions")
    )
    store.upsert(
        CURRENT_SALES_TABLE,
        latest.drop("versions").withColumnRenamed("all_versions", "versions"),
        ["transaction_id"],
    )


def seed_trend(store: Store, sales: DataFrame) -> None:
    """Initialize the monthly `trend` from loaded sales, storing one row per order and month for later retraction."""
    order_keys = ["transaction_id", "year_month"]
    unique_orders = sales.filter("NOT id_may_repeat").select(
        *order_keys, "revenue", "profit"
    )
    aggregated_orders = aggregate(
        sales.filter("id_may_repeat"),
        order_keys,
        revenue=total("revenue"),
        profit=total("profit"),
    )
    with store.transaction():
        _update_trend_totals(
            store,
            seed_sales(
                store, unique_orders.union(aggregated_orders), TREND_LINES_TABLE
            ),
        )


def track_trend(store: Store, batch: DataFrame) -> None:
    """Apply deltas from new sales and corrections to every affected month of the seeded `trend`."""
    merge_result = merge_messages(
        store,
        TREND_LINES_TABLE,
        clean_and_filter_lines(batch),
        recall=("year_month", *AMOUNT_DELTAS),
    )
    _update_trend_totals(store, merge_result)


def count_hourly_statuses(store: Store, batch: DataFrame) -> None:
    """Aggregate the count and revenue of valid messages by UTC hour and status in `hourly_status`.

    Late messages go to `late_messages` instead. Lateness is based on the message's arrival delay,
    so it is independent of processing time.
    """
    append_new_messages(
        store, LATE_MESSAGES_TABLE, clean_and_filter_lines(batch.filter(_is_late()))
    )
    new_messages = append_new_messages(
        store,
        MESSAGES_TABLE,
        _select_valid_messages(batch.filter(~_is_late()), "order_status", "revenue"),
    )
    group_keys = ["hour_start", "order_status"]
    with_hour = new_messages.withColumn("hour_start", dates.utc_hour(col("changed_at")))
    deltas = aggregate(
        with_hour, group_keys, messages="count(*)", revenue=decimal_total("revenue")
    )
    add_to_totals(store, HOURLY_STATUS_TABLE, deltas, group_keys, size="messages")


def track_customers(store: Store, batch: DataFrame) -> None:
    """Maintain per-customer totals in `customers`, using the latest version of each transaction.

    A correction can move a customer's last order date earlier, which a running maximum cannot handle.
    Totals are therefore stored per customer and day, then re-aggregated for the affected customers.
    """
    daily_keys = ["customer_id", "order_date"]
    line_columns = (*daily_keys, *AMOUNT_DELTAS)
    messages = clean_and_filter_lines(batch).select(
        "transaction_id", *VERSION_COLUMNS, *line_columns
    )
    merge_result = merge_messages(
        store, CUSTOMER_LINES_TABLE, messages, recall=line_columns
    )
    deltas = aggregate(
        merge_result.signed(), daily_keys, **AMOUNT_DELTAS, orders="sum(sign)"
    )
    daily_totals = add_to_totals(
        store, CUSTOMER_DAYS_TABLE, deltas, daily_keys, size="orders"
    )
    if CUSTOMERS_TABLE in store:
        # A customer with no remaining daily totals still needs a tombstone row to be deleted.
        affected_customers = daily_totals.select("customer_id")
        daily_totals = store.read(
            CUSTOMER_DAYS_TABLE, matching=affected_customers
        ).unionByName(affected_customers, allowMissingColumns=True)
    customers = aggregate(
        daily_totals,
        ["customer_id"],
        orders="sum(orders)",
        revenue="sum(revenue)",
        profit="sum(profit)",
        last_order_date="max(order_date)",
        is_returning="sum(orders) > 1",
    )
    store.upsert(
        CUSTOMERS_TABLE,
        customers.withColumn(DELETED_COLUMN, col("orders").isNull()),
        ["customer_id"],
    )


def watch_health(store: Store, batch: DataFrame) -> None:
    """Track replays, invalid messages, revenue mismatches and delays by UTC arrival date in `feed_health`."""
    new_messages = append_new_messages(
        store,
        MESSAGES_TABLE,
        enrich(normalize_and_validate(batch)).select(
            *ENVELOPE_SCHEMA.names, "reason", "revenue_is_valid"
        ),
    )
    message_metrics = new_messages.withColumns(
        {
            "is_late": _is_late(),
            "delay": _arrival_delay_micros() / dates.MICROS_PER_SECOND,
        }
    )
    deliveries = batch.select(
        dates.utc_date(col("received_at")).alias("received_date"),
        lit(1).alias("delivery"),
    )
    daily_metrics = aggregate(
        deliveries.unionByName(message_metrics, allowMissingColumns=True),
        ["received_date"],
        deliveries="count(delivery)",
        messages="count(message_id)",
        invalid_messages="count(reason)",
        revenue_mismatches="count_if(reason IS NULL AND NOT revenue_is_valid)",
        late_messages="count_if(is_late)",
        max_delay_seconds="max(delay)",
    )
    add_to_totals(
        store,
        FEED_HEALTH_TABLE,
        daily_metrics,
        ["received_date"],
        size="deliveries",
        greatest=["max_delay_seconds"],
    )


def match_returns(store: Store, batch: DataFrame) -> None:
    """Upsert each transaction's first return into `returns`, with its earliest sale in the preceding 30 days, if any.

    Transactions are rematched as their messages arrive, so a sale may arrive after its return.
    """
    join_keys = ["transaction_id"]
    messages = (
        _select_valid_messages(
            batch, *join_keys, "order_status", "customer_id", "revenue"
        )
        .drop("received_at")
        .distinct()
    )
    # Only the earliest events are used, so appending a replayed message does not change the result.
    events = store.append(
        RETURN_EVENTS_TABLE,
        messages.filter("order_status IN ('Returned', 'Completed')"),
        range_by=join_keys[0],
    )
    if RETURNS_TABLE in store:
        events = materialize(
            store.read(RETURN_EVENTS_TABLE, matching=events.select(*join_keys))
        )

    returns = events.filter("order_status = 'Returned'").selectExpr(
        *join_keys,
        "changed_at AS returned_at",
        "message_id",
        "customer_id",
        "revenue AS returned_revenue",
    )
    returns = materialize(min_row_per_key(returns, *join_keys))
    sales = events.filter("order_status = 'Completed'").selectExpr(
        *join_keys, "changed_at AS sold_at"
    )
    micros_to_return = dates.micros_between(col("sold_at"), col("returned_at"))
    sales_in_window = lookup_join(
        sales, returns.select(*join_keys, "returned_at"), join_keys
    ).filter(micros_to_return.between(0, RETURN_WINDOW_DAYS * dates.MICROS_PER_DAY))
    matched = returns.join(
        aggregate(sales_in_window, join_keys, sold_at="min(sold_at)"), join_keys, "left"
    )
    hours_to_return = (micros_to_return / dates.MICROS_PER_HOUR).alias(
        "hours_to_return"
    )
    store.upsert(
        RETURNS_TABLE,
        matched.select(
            *join_keys,
            "customer_id",
            "sold_at",
            "returned_at",
            hours_to_return,
            "returned_revenue",
        ),
        join_keys,
    )


def _select_valid_messages(batch: DataFrame, *columns: str) -> DataFrame:
    return clean_and_filter_lines(batch).selectExpr(*ENVELOPE_SCHEMA.names, *columns)


def _update_trend_totals(store: Store, merge_result: MergeResult) -> None:
    deltas = aggregate(
        merge_result.signed(), ["year_month"], **AMOUNT_DELTAS, orders="sum(sign)"
    )
    add_to_totals(
        store,
        TREND_TABLE,
        deltas.withColumnRenamed("year_month", "period"),
        ["period"],
        size="orders",
    )


def _arrival_delay_micros() -> Column:
    return dates.micros_between(col("changed_at"), col("received_at"))


def _is_late() -> Column:
    return _arrival_delay_micros() > LATE_AFTER_HOURS * dates.MICROS_PER_HOUR
