"""Parquet directories with a per-file min/max index on a string key, so that key lookups can skip files."""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, from_json, get, lit, when, xxhash64

from tallyhouse.sources import files, parquet

ROWS_PER_FILE = 2_000_000

_INDEX_FILE = "_ranges.json"


class FileRange(NamedTuple):
    """The minimum and maximum key in a file."""

    low: str
    high: str
    name: str


def write_by_range(df: DataFrame, directory: str, key: str) -> None:
    """Write rows range-partitioned and sorted by a non-null key, with a range index. Hot keys span multiple files."""
    sorted_df = df.repartitionByRange(key, xxhash64(*df.columns)).sortWithinPartitions(
        key
    )
    write_with_range_index(sorted_df, directory, key)


def write_with_range_index(df: DataFrame, directory: str, key: str) -> None:
    """Write rows in their existing order and index each file's key range. Ranges may overlap for unsorted input."""
    parquet.writer(df).option("maxRecordsPerFile", ROWS_PER_FILE).parquet(directory)
    written_df = parquet.read(df.sparkSession, directory, df.schema)
    bounds = (
        written_df.groupBy("_metadata.file_name").agg(F.min(key), F.max(key)).collect()
    )
    ranges = sorted(FileRange(low, high, name) for name, low, high in bounds)
    files.create_text(df.sparkSession, f"{directory}/{_INDEX_FILE}", json.dumps(ranges))


def split_files_by_keys(
    spark: SparkSession, directory: str, keys_df: DataFrame
) -> tuple[list[str], list[str]]:
    """Split file paths into those that may contain a key from the single-column `keys_df` and the rest."""
    ranges = [
        FileRange(*entry)
        for entry in json.loads(files.read_text(spark, f"{directory}/{_INDEX_FILE}"))
    ]
    matched = (
        set(range(len(ranges)))
        if len(ranges) <= 1
        else _find_matching_ranges(ranges, keys_df.toDF("key"))
    )
    paths = [f"{directory}/{entry.name}" for entry in ranges]
    return [paths[index] for index in sorted(matched)], [
        path for index, path in enumerate(paths) if index not in matched
    ]


def _find_matching_ranges(ranges: list[FileRange], keys_df: DataFrame) -> set[int]:
    """Return the indices of the ranges that contain any of the keys.

    A binary search finds the last range starting at or before each key. Only one row per range is collected.
    """
    lower_bounds = from_json(
        lit(json.dumps([entry.low for entry in ranges])), "array<string>"
    )
    steps = lit([2**power for power in reversed(range(len(ranges).bit_length()))])
    range_index = aggregate(
        steps,
        lit(-1),
        lambda acc, step: when(
            get(lower_bounds, acc + step) <= keys_df.key, acc + step
        ).otherwise(acc),
    )
    min_key_by_range = dict(keys_df.groupBy(range_index).agg(F.min("key")).collect())
    matched, min_key = set(), None
    for index in reversed(range(len(ranges))):
        # Track the smallest key at or after the start of this range.
        min_key = min_key_by_range.get(index, min_key)
        if min_key is not None and min_key <= ranges[index].high:
            matched.add(index)
    return matched
