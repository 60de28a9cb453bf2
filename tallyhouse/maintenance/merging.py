"""Upsert new and corrected transactions from the change feed into stored sales.

Sales are loaded in one of two ways: seeded once into the `sales` table, which messages are then merged into, or
loaded file by file into `landed_sales`. In the latter case `sales` holds only messages, which override landed rows
regardless of arrival order. Jobs that maintain totals merge messages into their own narrow tables and modify neither.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tallyhouse.curation.cleaning import clean_and_filter_lines
from tallyhouse.curation.rules import STANDARD_RULES, ValidationRules
from tallyhouse.operators.joins import broadcast_if_small, prepare_join_keys
from tallyhouse.operators.ranking import max_row_per_key
from tallyhouse.schemas import CLEANED_SALES_SCHEMA
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import Store

log = logging.getLogger(__name__)

SALES_TABLE = "sales"
LANDED_SALES_TABLE = "landed_sales"
# Sort key for a transaction's versions; higher is newer. Both columns are null for rows from the export.
VERSION_COLUMNS = ("changed_at", "message_id")


class MergeResult(NamedTuple):
    """The rows that a merge added to the table and the rows they replaced."""

    added: DataFrame
    displaced: DataFrame

    def signed(self) -> DataFrame:
        """Return added rows with `sign` 1 and replaced rows with `sign` -1, for computing aggregate deltas."""
        columns = self.displaced.columns
        return self.added.selectExpr(*columns, "1 AS sign").union(
            self.displaced.selectExpr(*columns, "-1 AS sign")
        )


class MergeCounts(NamedTuple):
    """The number of transaction ids inserted and updated by a merge."""

    inserted: int
    updated: int


def has_sales(store: Store) -> bool:
    """Return whether the store has a `sales` or `landed_sales` table."""
    return SALES_TABLE in store or LANDED_SALES_TABLE in store


def read_current_sales(store: Store) -> DataFrame:
    """Return the current cleaned sales with their `VERSION_COLUMNS`. Raises if the store has no sales."""
    if LANDED_SALES_TABLE not in store:
        return store.read(SALES_TABLE)
    landed_df = _with_null_version(
        store.read(LANDED_SALES_TABLE).select(*CLEANED_SALES_SCHEMA.names)
    )
    if SALES_TABLE not in store:
        return landed_df
    merged_df = store.read(SALES_TABLE)
    return landed_df.join(
        prepare_join_keys(merged_df.select("transaction_id")),
        "transaction_id",
        "left_anti",
    ).unionByName(merged_df)


def initialize_sales_store(store: Store, sales: DataFrame) -> int:
    """Seed a store with cleaned sales, commit, and return the row count. Raises if the store already has sales.

    Rows are written in input order to avoid a full shuffle. Compaction sorts them.
    """
    if has_sales(store):
        raise ValueError(f"{store.path} already holds sales")
    with store.transaction():
        return seed_sales(store, sales, keep_order=True).added.count()


def seed_sales(
    store: Store, sales: DataFrame, table: str = SALES_TABLE, keep_order: bool = False
) -> MergeResult:
    """Create a merge target table from cleaned sales or a subset of their columns."""
    if table in store:
        raise ValueError(f"{store.path} already holds a table {table}")
    return _initialize_table(store, table, _with_null_version(sales), keep_order)


def merge_feed(
    store: Store, feed: DataFrame, rules: ValidationRules = STANDARD_RULES
) -> MergeCounts:
    """Upsert the feed into the stored sales and commit. The merge is idempotent."""
    messages = (
        clean_and_filter_lines(feed, rules)
        .withColumn("id_may_repeat", lit(False))
        .select(*CLEANED_SALES_SCHEMA.names, *VERSION_COLUMNS)
    )
    with store.transaction():
        merge_result = merge_messages(store, SALES_TABLE, messages)
    changes_df = merge_result.signed().select("transaction_id", "sign")
    if LANDED_SALES_TABLE in store:
        overridden_df = store.read(
            LANDED_SALES_TABLE, matching=merge_result.added.select("transaction_id")
        )
        changes_df = changes_df.union(overridden_df.selectExpr("transaction_id", "-1"))
    updated_count_expr = "count(DISTINCT if(sign < 0, transaction_id, NULL))"
    num_changed, num_updated = changes_df.selectExpr(
        "count_if(sign > 0)", updated_count_expr
    ).first()
    counts = MergeCounts(num_changed - num_updated, num_updated)
    log.info("Merged the feed: %d ids inserted, %d updated", *counts)
    return counts


def merge_messages(
    store: Store, table: str, messages: DataFrame, recall: Sequence[str] = ()
) -> MergeResult:
    """Replace all stored rows of each transaction with its latest valid message, if that message is newer.

    Only files that may contain the messages' transaction ids are scanned, and none are rewritten. For
    replaced rows, only the id and the columns in `recall` are read. If the table was not seeded, it is
    created with the columns of `messages`.
    """
    columns = store.columns(table) if table in store else messages.columns
    payload_columns = [name for name in columns if name not in VERSION_COLUMNS]
    versions_df = messages.withColumn("id_may_repeat", lit(False)).selectExpr(
        *VERSION_COLUMNS, *payload_columns
    )
    latest_df = max_row_per_key(versions_df, "transaction_id")
    if table not in store:
        return _initialize_table(store, table, latest_df)

    latest_df = materialize(latest_df)
    existing_df = store.read(table, matching=latest_df.select("transaction_id"))
    existing_df = materialize(
        existing_df.selectExpr("transaction_id", *VERSION_COLUMNS, *recall)
    )
    existing_versions_df = broadcast_if_small(
        existing_df.filter("message_id IS NOT NULL").drop(*recall)
    )
    is_stale = expr("""new.transaction_id = old.transaction_id
        AND (new.changed_at, new.message_id) <= (old.changed_at, old.message_id)""")
    updates_df = latest_df.alias("new").join(
        existing_versions_df.alias("old"), is_stale, "left_anti"
    )
    added_df = store.upsert(table, updates_df, ["transaction_id"])
    return MergeResult(
        added_df,
        existing_df.drop(*VERSION_COLUMNS).join(
            added_df, "transaction_id", "left_semi"
        ),
    )


def _with_null_version(sales: DataFrame) -> DataFrame:
    return sales.selectExpr(
        "*", "timestamp(NULL) AS changed_at", "bigint(NULL) AS message_id"
    )


def _initialize_table(
    store: Store, table: str, df: DataFrame, keep_order: bool = False
) -> MergeResult:
    added_df = store.replace(
        table, df, range_by="transaction_id", keep_order=keep_order
    )
    return MergeResult(added_df, added_df.filter("false"))
