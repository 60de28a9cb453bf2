"""Incrementally load new CSV exports from a landing directory.

Three tables are updated in one commit: `files`, the log of loaded files; `winners`, the raw row that
currently survives deduplication for each id, valid or not; and `landed_sales`, the cleaned rows.
Regardless of arrival order, the result is the same as cleaning all files in a single batch.
Files are assumed to be complete and immutable once they appear.
"""

from __future__ import annotations

import logging

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, substr

from tallyhouse.curation.cleaning import normalize_and_validate, enrich
from tallyhouse.curation.duplicates import (
    to_dedup_candidates,
    select_survivors,
    survivors_to_raw_lines,
)
from tallyhouse.curation.rules import STANDARD_RULES, ValidationRules
from tallyhouse.functions.money import total
from tallyhouse.maintenance.merging import LANDED_SALES_TABLE, SALES_TABLE
from tallyhouse.operators.grouping import aggregate
from tallyhouse.schemas import CLEANED_SALES_SCHEMA
from tallyhouse.sources import files
from tallyhouse.sources.csv_files import read_sales_files, require_csv
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import DELETED_COLUMN, Store

log = logging.getLogger(__name__)

FILES_TABLE = "files"
WINNERS_TABLE = "winners"


def load_new_files(
    store: Store,
    landing_dir: str,
    rules: ValidationRules = STANDARD_RULES,
    files_per_commit: int = 20_000,
) -> int:
    """Merge new files into the store and return how many were loaded. Nothing is written if there are none."""
    spark = store.spark
    if SALES_TABLE in store and FILES_TABLE not in store:
        raise ValueError(f"{store.path} holds sales that were not loaded file by file")
    require_csv(spark, landing_dir)
    base_path = f"{files.qualify_path(spark, landing_dir).rstrip('/')}/"
    all_files_df = _with_file_name(
        files.list_data_files(spark, landing_dir), base_path
    ).select("file_name")
    num_loaded = 0
    while True:
        new_files_df = (
            all_files_df.join(store.read(FILES_TABLE), "file_name", "left_anti")
            if FILES_TABLE in store
            else all_files_df
        )
        file_names = [
            row.file_name
            for row in new_files_df.orderBy("file_name").take(files_per_commit)
        ]
        if file_names:
            raw_sales = materialize(
                _with_file_name(
                    read_sales_files(spark, [base_path + name for name in file_names]),
                    base_path,
                )
            )
            with store.transaction():
                _record_files(store, raw_sales, file_names)
                _merge_lines(store, raw_sales, rules)
        num_loaded += len(file_names)
        if len(file_names) < files_per_commit:
            log.info("Loaded %d new files from %s", num_loaded, landing_dir)
            return num_loaded


def file_report(store: Store) -> DataFrame:
    """Return each loaded file's data row count, and the count and revenue of the stored sales it contributed.

    A row duplicated across files is attributed to the first file by name.
    """
    if FILES_TABLE not in store:
        return store.spark.createDataFrame(
            [], "file_name string, data_rows long, kept_rows long, revenue double"
        )
    file_totals_df = aggregate(
        store.read(LANDED_SALES_TABLE),
        ["file_name"],
        kept_rows="count(*)",
        revenue=total("revenue"),
    )
    return store.read(FILES_TABLE).join(file_totals_df, "file_name", "left").fillna(0)


def _with_file_name(df: DataFrame, base_path: str) -> DataFrame:
    """Replace `path` with `file_name`, the path relative to the landing directory."""
    return df.withColumn("file_name", substr("path", lit(len(base_path) + 1))).drop(
        "path"
    )


def _record_files(store: Store, raw_sales: DataFrame, file_names: list[str]) -> None:
    files_df = store.spark.createDataFrame(
        pa.table({"file_name": file_names})
    ).withColumn("is_data", lit(False))
    entries_df = files_df.union(raw_sales.select("file_name", lit(True)))
    store.append(
        FILES_TABLE, aggregate(entries_df, ["file_name"], data_rows="count_if(is_data)")
    )


def _merge_lines(store: Store, raw_sales: DataFrame, rules: ValidationRules) -> None:
    # Rows without an id can never become valid, so they are left out of the deduplication state.
    candidates_df = to_dedup_candidates(raw_sales.filter("trim(transaction_id) <> ''"))
    if WINNERS_TABLE in store:
        candidates_df = candidates_df.unionByName(
            store.read(WINNERS_TABLE, matching=candidates_df.select("raw_id"))
        )
    deduplicated_df = survivors_to_raw_lines(
        store.upsert(WINNERS_TABLE, select_survivors(candidates_df), ["raw_id"])
    )
    cleaned_df = enrich(
        normalize_and_validate(
            deduplicated_df.withColumn("raw_id", col("transaction_id")), rules
        )
    )
    cleaned_df = cleaned_df.selectExpr(
        "raw_id",
        *CLEANED_SALES_SCHEMA.names,
        "file_name",
        f"reason IS NOT NULL AS {DELETED_COLUMN}",
    )
    store.upsert(LANDED_SALES_TABLE, cleaned_df, ["transaction_id", "raw_id"])
