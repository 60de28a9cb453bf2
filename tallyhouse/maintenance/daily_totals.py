"""Totals by day, region and category, updated incrementally for late-arriving sales and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyhouse.curation.cleaning import clean_and_filter_lines
from tallyhouse.curation.rules import STANDARD_RULES, ValidationRules
from tallyhouse.maintenance.merging import MergeResult, merge_messages, seed_sales
from tallyhouse.maintenance.totals import AMOUNT_DELTAS, add_to_totals
from tallyhouse.operators.grouping import aggregate
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Store

DAILY_TOTALS_TABLE = "daily_totals"
DAILY_LINES_TABLE = "daily_lines"

_GROUP_COLUMNS = ["order_date", "region", "category"]
# Columns needed to retract a row from the totals.
_LINE_COLUMNS = (*_GROUP_COLUMNS, "revenue", "profit", "quantity")


def build(store: Store, sales: DataFrame) -> None:
    """Initialize the store's daily totals from cleaned sales."""
    if DAILY_TOTALS_TABLE in store:
        raise ValueError(f"{store.path} already holds daily totals")
    with store.transaction():
        seed_result = seed_sales(
            store, sales.select("transaction_id", *_LINE_COLUMNS), DAILY_LINES_TABLE
        )
        add_to_totals(
            store,
            DAILY_TOTALS_TABLE,
            _compute_deltas(seed_result),
            _GROUP_COLUMNS,
            size="transactions",
        )


def refresh(
    store: Store, feed: DataFrame, rules: ValidationRules = STANDARD_RULES
) -> DataFrame:
    """Apply the feed to the affected groups and return all totals with this run's `revenue_change`."""
    with store.transaction():
        deltas_df = materialize(
            _compute_deltas(
                merge_messages(
                    store,
                    DAILY_LINES_TABLE,
                    clean_and_filter_lines(feed, rules),
                    recall=_LINE_COLUMNS,
                )
            )
        )
        add_to_totals(
            store, DAILY_TOTALS_TABLE, deltas_df, _GROUP_COLUMNS, size="transactions"
        )
    revenue_changes_df = deltas_df.selectExpr(
        *_GROUP_COLUMNS, "revenue AS revenue_change"
    )
    return (
        store.read(DAILY_TOTALS_TABLE)
        .join(revenue_changes_df, _GROUP_COLUMNS, "left")
        .fillna({"revenue_change": 0})
    )


def _compute_deltas(merge_result: MergeResult) -> DataFrame:
    return aggregate(
        merge_result.signed(),
        _GROUP_COLUMNS,
        transactions="sum(sign)",
        **AMOUNT_DELTAS,
        units_sold="sum(sign * quantity)",
    )
