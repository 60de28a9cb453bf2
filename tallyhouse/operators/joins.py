"""Joins of a large DataFrame to a lookup table with one or a few rows per key.

The lookup table's size is measured before the join, so it should be stored or checkpointed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, pmod, spark_partition_id, xxhash64

from tallyhouse.operators.grouping import aggregate, union_by_name
from tallyhouse.operators.sizes import fits_broadcast, frequent_keys
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.scratch import materialize

# Salts hash to arbitrary partitions, so many are needed per task to balance the load.
_SALTS_PER_TASK = 32


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough."""
    return broadcast(df) if fits_broadcast(df) else df


def prepare_join_keys(keys: DataFrame) -> DataFrame:
    """Prepare keys for a semi or anti join: broadcast them if small enough, otherwise deduplicate them."""
    return broadcast(keys) if fits_broadcast(keys) else keys.distinct()


def anti_join_in_place(df: DataFrame, exclusions: Sequence[DataFrame]) -> DataFrame:
    """Anti join a Parquet scan against every table in `exclusions`, optimized for a result that is read often.

    Only keys and row positions are shuffled, eagerly and once. Excluded rows are recorded in deletion bitmaps of 4096
    rows each, which are broadcast on every read. Falls back to a regular anti join if the bitmaps are too large.
    """
    schemas = dict.fromkeys(tuple(keys.columns) for keys in exclusions)
    key_tables = [
        union_by_name(keys for keys in exclusions if tuple(keys.columns) == schema)
        for schema in schemas
    ]
    indexed = df.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _row"
    )
    indexed = indexed.withColumns(
        {"_page": expr("_row div 4096"), "_word": expr("int(_row div 64 % 64)")}
    )
    matched = union_by_name(
        indexed.join(keys, keys.columns, "left_semi") for keys in key_tables
    )
    words = aggregate(
        matched,
        ["_file", "_page", "_word"],
        bits="bit_or(shiftleft(1L, int(_row % 64)))",
    )
    bitmaps = aggregate(
        words,
        ["_file", "_page"],
        bits="map_from_entries(collect_list(struct(_word, bits)))",
    )
    bitmaps = materialize(
        bitmaps.selectExpr(
            "_file", "_page", "transform(sequence(0, 63), word -> bits[word]) AS _bits"
        )
    )
    if not fits_broadcast(bitmaps):
        return reduce(
            lambda acc, keys: acc.join(keys, keys.columns, "left_anti"), key_tables, df
        )
    with_bitmaps = indexed.join(broadcast(bitmaps), ["_file", "_page"], "left")
    return with_bitmaps.filter(
        "coalesce(getbit(_bits[_word], int(_row % 64)), 0) = 0"
    ).select(*df.columns)


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join that tolerates skewed join keys.

    A small lookup table is broadcast to avoid shuffling `df`; a larger one uses a salted join.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), list(on), how)
    return salted_join(df, lookup, on, how)


def salted_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left shuffle join, salting each hot key of `df` in proportion to its share of the rows.

    Only lookup rows with hot keys are replicated. A row's salt is derived from its content and partition id,
    so duplicate rows are distributed too and a retried task produces the same salts.
    """
    num_salts = f"ceil({_SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)} * share) AS _salts"
    hot_keys = broadcast(
        frequent_keys(df, on)
        .selectExpr("hash AS _hash", num_salts)
        .filter("_salts > 1")
    )

    def with_salt_count(side: DataFrame) -> DataFrame:
        return (
            side.withColumn("_hash", xxhash64(*on))
            .join(hot_keys, "_hash", "left")
            .fillna({"_salts": 1})
        )

    salt = pmod(xxhash64(*df.columns, spark_partition_id()), "_salts")
    salted = with_salt_count(df).select(*df.columns, salt.alias("_salt"))
    replicated = with_salt_count(lookup).select(
        *lookup.columns, expr("explode(sequence(0, _salts - 1)) AS _salt")
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")
