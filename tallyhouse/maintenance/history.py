"""Transaction history (SCD Type 2): every version with its validity period, for point-in-time reporting."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyhouse.curation.cleaning import clean_and_filter_lines
from tallyhouse.curation.rules import STANDARD_RULES, ValidationRules
from tallyhouse.functions.dates import year_month
from tallyhouse.functions.money import total
from tallyhouse.operators.grouping import aggregate
from tallyhouse.operators.joins import broadcast_if_small
from tallyhouse.operators.running import with_running_totals
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Store

HISTORY_TABLE = "history"

_TRACKED_COLUMNS = ("order_date", "order_status", "revenue", "profit")


def record_versions(
    store: Store, feed: DataFrame, rules: ValidationRules = STANDARD_RULES
) -> None:
    """Upsert the feed's valid messages into the history table.

    Versions of the affected transactions are renumbered, so a late-arriving message is ordered
    correctly among the existing versions. Other transactions are unchanged.
    """
    messages_df = clean_and_filter_lines(feed, rules).selectExpr(
        "transaction_id", "message_id", "changed_at AS valid_from", *_TRACKED_COLUMNS
    )
    messages_df = materialize(messages_df.distinct())
    if HISTORY_TABLE in store:
        existing_df = store.read(
            HISTORY_TABLE, matching=messages_df.select("transaction_id")
        )
        messages_df = materialize(
            messages_df.union(existing_df.select(*messages_df.columns)).distinct()
        )
    versions_df = with_running_totals(
        messages_df,
        ["valid_from", "message_id"],
        {"version": "1"},
        ["transaction_id"],
        {"valid_to": "valid_from"},
    )
    version_exprs = (
        "int(version) AS version",
        "message_id",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )
    updates_df = versions_df.selectExpr(
        "transaction_id", *version_exprs, *_TRACKED_COLUMNS
    )
    with store.transaction():
        store.upsert(HISTORY_TABLE, updates_df, ["transaction_id", "message_id"])


def as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the version of each transaction that was valid at `timestamp`."""
    return history.filter(_is_valid_at(timestamp))


def restatements(
    sales: DataFrame, history: DataFrame, timestamp: datetime
) -> DataFrame:
    """Compare monthly transaction counts and revenue as of `timestamp` with their current values.

    A row in the loaded `sales` has no start time and is valid until the first message for its transaction.
    """
    first_changes_df = broadcast_if_small(
        history.filter("version = 1").selectExpr(
            "transaction_id", "valid_from AS valid_to"
        )
    )
    initial_df = sales.select("transaction_id", "year_month", "revenue").join(
        first_changes_df, "transaction_id", "left"
    )
    updates_df = history.withColumn("year_month", year_month(col("order_date")))
    versions_df = initial_df.unionByName(
        updates_df, allowMissingColumns=True
    ).withColumns({"held": _is_valid_at(timestamp), "holds": col("valid_to").isNull()})
    return aggregate(
        versions_df.filter("held OR holds"),
        ["year_month"],
        transactions_then="count_if(held)",
        transactions_now="count_if(holds)",
        revenue_then=total("int(held) * revenue"),
        revenue_now=total("int(holds) * revenue"),
        revenue_change=total("(int(holds) - int(held)) * revenue"),
    )


def _is_valid_at(timestamp: datetime) -> Column:
    start = col("valid_from")
    end = col("valid_to")
    return (start.isNull() | (start <= timestamp)) & (end.isNull() | (end > timestamp))
