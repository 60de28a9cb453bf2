"""Merge-on-read Parquet tables with atomic multi-table transactions.

Each change is written to a new folder, so write cost scales with the change rather than the table. A small
versioned commit file then lists each table's folders. Readers use the latest commit, so they never see
partial writes and a failed run has no effect. Only one writer at a time is supported.

Large folders of a keyed table are range-partitioned by that key, so key lookups read only the files with
matching ranges. A bulk load may preserve its row order instead; its files then have wider ranges until the
table is compacted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit
from pyspark.sql.types import StructType

from tallyhouse.operators.grouping import union_by_name
from tallyhouse.operators.joins import anti_join_in_place, prepare_join_keys
from tallyhouse.operators.sizes import estimated_bytes, fits_broadcast
from tallyhouse.session import get_broadcast_threshold
from tallyhouse.sources import files, key_ranges, parquet
from tallyhouse.sources.scratch import new_scratch_path

MAX_FOLDERS = 6
DELETED_COLUMN = "_deleted"


class Store:
    """The tables under one path, as of the latest commit plus any changes in the open transaction."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._read_latest_commit()

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def columns(self, name: str) -> list[str]:
        """Return a table's column names, excluding the tombstone column."""
        return [
            column for column in self._schema(name).names if column != DELETED_COLUMN
        ]

    def read(self, name: str, matching: DataFrame | None = None) -> DataFrame:
        """Read a table, optionally keeping only rows whose full or partial key appears in `matching`.

        File pruning and key filtering are applied to each folder's scan, before the folders are merged.
        """
        rows = self._combine(name, self._table(name)["folders"], matching)
        return self._visible(name, rows.filter(f"NOT {DELETED_COLUMN}"))

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        range_by: str | None = None,
        keep_order: bool = False,
    ) -> DataFrame:
        """Overwrite the table with `rows`. Like the other write methods, this returns the written rows.

        The table is partitioned by the columns `partition_by`, or range-partitioned by the string column `range_by`.
        `keep_order` skips the range shuffle for this write only; later writes and compactions still perform it.
        """
        self._tables.pop(name, None)
        return self._add(name, rows, partition_by, range_by, keep_order)

    def append(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        range_by: str | None = None,
    ) -> DataFrame:
        """Append rows. A new table is partitioned as described in `replace`."""
        return self._add(name, rows, partition_by, range_by)

    def upsert(self, name: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Upsert rows, replacing all stored rows with the same key. Keys in `rows` must be unique and non-null.

        A row whose optional `DELETED_COLUMN` is true is a tombstone and only deletes the stored rows. A new table is
        range-partitioned by the first key column if it is a string.
        """
        return self._add(
            name,
            rows,
            range_by=key[0] if (key[0], "string") in rows.dtypes else None,
            key=list(key),
        )

    def replace_where(self, name: str, rows: DataFrame, condition: str) -> DataFrame:
        """Overwrite the stored rows matching a SQL condition with the matching `rows`, even if there are none."""
        return self._add(name, rows.filter(condition), condition=condition)

    def compact(self, name: str, start: int = 0) -> None:
        """Compact a table's folders from index `start` onward into a single folder."""
        folders = self._table(name)["folders"]
        rows = self._combine(name, folders[start:])
        compacted_folder = self._write(
            name, rows if start else rows.filter(f"NOT {DELETED_COLUMN}")
        )
        folders[start:] = [{**folders[start], **compacted_folder}]

    @contextmanager
    def transaction(self, bookmark: str | None = None) -> Iterator[None]:
        """Atomically commit all changes made in the block, or roll them back on failure.

        `bookmark` records how far the job has read its input.
        """
        try:
            yield
            self._commit(bookmark)
        except BaseException:
            self._read_latest_commit()
            raise

    def unused_folders(self) -> list[str]:
        """List orphaned folders from earlier versions and failed runs, for a retention policy to expire."""
        referenced = {
            folder["path"]
            for table in self._tables.values()
            for folder in table["folders"]
        }
        existing = {
            f"{name}/{entry}"
            for name in self._tables
            for entry in files.names(self.spark, f"{self.path}/{name}")
        }
        return [f"{self.path}/{path}" for path in sorted(existing - referenced)]

    def _read_latest_commit(self) -> None:
        commit_file = files.max_file_name(self.spark, f"{self.path}/_commits", "*.json")
        commit = (
            json.loads(
                files.read_text(self.spark, f"{self.path}/_commits/{commit_file}")
            )
            if commit_file
            else {}
        )
        self.version: int = commit.get("version", 0)
        self.bookmark: str | None = commit.get("bookmark")
        self._tables: dict[str, dict] = commit.get("tables", {})

    def _commit(self, bookmark: str | None) -> None:
        commit = {
            "version": self.version + 1,
            "bookmark": bookmark or self.bookmark,
            "tables": self._tables,
        }
        files.create_text(
            self.spark,
            f"{self.path}/_commits/{commit['version']:010d}.json",
            json.dumps(commit),
        )
        self.version, self.bookmark = commit["version"], commit["bookmark"]

    def _add(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        range_by: str | None = None,
        keep_order: bool = False,
        **replace_spec,
    ) -> DataFrame:
        if DELETED_COLUMN not in rows.columns:
            rows = rows.withColumn(DELETED_COLUMN, lit(False))
        metadata = {
            "schema": rows.schema.jsonValue(),
            "partition_by": list(partition_by),
            "range_by": range_by,
        }
        folders = self._tables.setdefault(name, metadata | {"folders": []})["folders"]
        new_folder = {**self._write(name, rows, keep_order), "replaces": replace_spec}
        folders.append(new_folder)
        # `replace_where` only adds a filter at read time, which does not justify rewriting the rest of the table.
        if len(folders) > MAX_FOLDERS and "condition" not in replace_spec:
            self.compact(name, _find_compaction_start(folders))
        return self._visible(name, self._open(name, new_folder))

    def _table(self, name: str) -> dict:
        if name not in self:
            raise FileNotFoundError(f"No table {name} is stored in {self.path}")
        return self._tables[name]

    def _schema(self, name: str) -> StructType:
        return StructType.fromJson(self._table(name)["schema"]).toNullable()

    def _write(self, name: str, rows: DataFrame, keep_order: bool = False) -> dict:
        schema = self._schema(name)
        table = self._tables[name]
        if set(rows.columns) != set(schema.names):
            raise ValueError(
                f"The table {name} has the columns {schema.names}, not {rows.columns}"
            )
        relative_path = f"{name}/{self.version + 1:010d}-{uuid.uuid4().hex[:12]}"
        rows = rows.to(schema)
        folder_path = f"{self.path}/{relative_path}"
        use_range_index = bool(table.get("range_by")) and estimated_bytes(
            rows
        ) > get_broadcast_threshold(self.spark)
        if use_range_index and keep_order:
            key_ranges.write_with_range_index(rows, folder_path, table["range_by"])
        elif use_range_index:
            key_ranges.write_by_range(rows, folder_path, table["range_by"])
        elif partition_by := table["partition_by"]:
            parquet.writer(rows.hint("rebalance", *partition_by)).parquet(
                folder_path, partitionBy=partition_by
            )
        else:
            parquet.writer(rows).parquet(folder_path)
        return {
            "path": relative_path,
            "bytes": files.size(self.spark, folder_path),
            "in_ranges": use_range_index,
        }

    def _open(self, name: str, folder: dict) -> DataFrame:
        return parquet.read(
            self.spark, f"{self.path}/{folder['path']}", self._schema(name)
        )

    def _split(
        self, name: str, folder: dict, keys_df: DataFrame
    ) -> tuple[DataFrame, list[str]]:
        """Return the rows of a folder's files that may contain a key in `keys_df`, and the pruned file paths."""
        range_column = self._tables[name].get("range_by")
        if not folder.get("in_ranges") or range_column not in keys_df.columns:
            return self._open(name, folder), []
        matched_paths, pruned_paths = key_ranges.split_files_by_keys(
            self.spark, f"{self.path}/{folder['path']}", keys_df.select(range_column)
        )
        return (
            parquet.read_files(self.spark, matched_paths, self._schema(name)),
            pruned_paths,
        )

    def _visible(self, name: str, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(*self.columns(name))

    def _combine(
        self, name: str, folders: list[dict], matching: DataFrame | None = None
    ) -> DataFrame:
        if matching is None:
            return self._combine_whole(name, folders)
        keys_df = prepare_join_keys(matching)
        folder_dfs = [
            self._split(name, folder, matching)[0].join(
                keys_df, keys_df.columns, "left_semi"
            )
            for folder in folders
        ]
        return _merge_on_read(
            folders, folder_dfs, _get_upsert_keys(folders, folder_dfs)
        )

    def _combine_whole(self, name: str, folders: list[dict]) -> DataFrame:
        """Merge folders, broadcasting upsert keys that fit and otherwise pruning files by key range where possible."""
        folder_dfs = [self._open(name, folder) for folder in folders]
        upsert_keys = _get_upsert_keys(folders, folder_dfs)
        broadcast_keys = {
            index: broadcast(keys_df)
            for index, keys_df in upsert_keys.items()
            if fits_broadcast(keys_df)
        }
        if not len(broadcast_keys) < len(upsert_keys) == len(folders) - 1:
            return _merge_on_read(folders, folder_dfs, upsert_keys | broadcast_keys)
        affected_df, unaffected_paths = self._split(
            name, folders[0], union_by_name(upsert_keys.values())
        )
        upserts_df = _merge_on_read(
            folders,
            [affected_df.filter("false"), *folder_dfs[1:]],
            upsert_keys | broadcast_keys,
        )
        merged_df = upserts_df.unionByName(
            anti_join_in_place(affected_df, list(upsert_keys.values()))
        )
        return (
            merged_df.unionByName(
                parquet.read_files(self.spark, unaffected_paths, self._schema(name))
            )
            if unaffected_paths
            else merged_df
        )


def open_store(spark: SparkSession, path: str | None) -> Store:
    """Open the store at `path`, or a new store in scratch space if no path is given."""
    return Store(spark, path or new_scratch_path(spark, "store"))


def _get_upsert_keys(
    folders: list[dict], folder_dfs: list[DataFrame]
) -> dict[int, DataFrame]:
    """Map the index of each upsert folder, excluding the base folder, to a DataFrame of its keys."""
    key_columns = {
        index: folder["replaces"].get("key")
        for index, folder in enumerate(folders)
        if index
    }
    return {
        index: folder_dfs[index].select(*key)
        for index, key in key_columns.items()
        if key
    }


def _merge_on_read(
    folders: list[dict], folder_dfs: list[DataFrame], upsert_keys: dict[int, DataFrame]
) -> DataFrame:
    """Union all folders, dropping rows superseded by a later folder."""
    merged_df = folder_dfs[0]
    for index in range(1, len(folders)):
        if index in upsert_keys:
            merged_df = merged_df.join(
                upsert_keys[index], upsert_keys[index].columns, "left_anti"
            )
        if condition := folders[index]["replaces"].get("condition"):
            merged_df = merged_df.filter(f"({condition}) IS NOT TRUE")
        merged_df = folder_dfs[index].unionByName(merged_df)
    return merged_df


def _find_compaction_start(folders: list[dict]) -> int:
    """Return the index of the first folder no larger than all later ones combined, to rarely rewrite large folders.

    Partial compaction requires all appends or all upserts on the same key; otherwise this returns 0.
    """
    sizes = [folder["bytes"] for folder in folders]
    start = next(
        (i for i in range(len(sizes) - 2) if sizes[i] <= sum(sizes[i + 1 :])),
        len(sizes) - 2,
    )
    replace_spec = folders[start]["replaces"]
    has_same_spec = all(
        folder["replaces"] == replace_spec for folder in folders[start:]
    )
    return start if has_same_spec and "condition" not in replace_spec else 0
