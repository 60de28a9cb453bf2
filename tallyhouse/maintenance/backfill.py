"""Reprocessing a range of months after a cleaning rule has changed."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from tallyhouse.curation.cleaning import clean_and_filter_lines
from tallyhouse.curation.duplicates import deduplicate
from tallyhouse.curation.rules import ValidationRules
from tallyhouse.schemas import RAW_SALES_SCHEMA, enforce_schema
from tallyhouse.sources.store import Store

MONTHLY_SALES_TABLE = "sales_by_month"

_MONTH_PATTERN = re.compile(r"[0-9]{4}-(0[1-9]|1[0-2])")


def write_monthly_partitions(store: Store, sales: DataFrame) -> None:
    """Write cleaned sales partitioned by month."""
    with store.transaction():
        store.replace(MONTHLY_SALES_TABLE, sales, partition_by=["year_month"])


def rebuild_months(
    store: Store,
    raw_sales: DataFrame,
    first_month: str,
    last_month: str,
    rules: ValidationRules,
) -> None:
    """Overwrite the partitions from `first_month` to `last_month` (yyyy-MM) with raw sales cleaned using `rules`.

    All partitions in the range, including any that end up empty, are replaced in one commit, so an
    interrupted backfill can simply be rerun. The row that survives deduplication may be in another month.
    Across months, only the date determines the survivor, so only id and date are read for out-of-range rows.
    """
    if not (
        _MONTH_PATTERN.fullmatch(first_month)
        and _MONTH_PATTERN.fullmatch(last_month)
        and first_month <= last_month
    ):
        raise ValueError(
            f"{first_month!r} to {last_month!r} is not a range of months of the form yyyy-MM"
        )
    raw_sales = enforce_schema(raw_sales, RAW_SALES_SCHEMA)
    date_filter = f"order_date BETWEEN '{first_month}-01' AND '{last_month}-31'"
    out_of_range_df = raw_sales.filter(f"({date_filter}) IS NOT TRUE").select(
        "transaction_id", "order_date"
    )
    deduplicated_df = deduplicate(
        raw_sales.filter(date_filter).unionByName(
            out_of_range_df, allowMissingColumns=True
        )
    ).filter(date_filter)
    partition_filter = f"year_month BETWEEN '{first_month}' AND '{last_month}'"
    with store.transaction():
        store.replace_where(
            MONTHLY_SALES_TABLE,
            clean_and_filter_lines(deduplicated_df, rules),
            partition_filter,
        )
