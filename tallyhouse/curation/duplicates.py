"""Deduplicate raw sales lines by transaction id.

The survivor is the line that sorts first by its raw columns from left to right, nulls first, so the result
is independent of input order. Ids are compared untrimmed: two that differ only in padding both survive
and become equal after trimming. `id_may_repeat` flags lines whose id appears with padding in the source,
on that line or any other. This lets every view count orders without shuffling ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.operators.grouping import hash_prefixed_key
from tallyhouse.operators.repeats import DuplicateSplit, split_duplicates

_IS_PADDED_ID = "NOT transaction_id <=> trim(transaction_id)"


def deduplicate(raw_df: DataFrame, *, single_scan: bool = False) -> DataFrame:
    """Return one line per transaction id, with the `id_may_repeat` flag.

    Where possible, only lines with duplicate ids are shuffled, at the cost of rescanning the input.
    `single_scan` shuffles all lines instead, which suits input that is expensive to read, such as CSV.
    """
    if single_scan:
        return survivors_to_raw_lines(select_survivors(to_dedup_candidates(raw_df)))
    unique_df, duplicates_df = split_by_id_uniqueness(raw_df)
    return unique_df.withColumn("id_may_repeat", expr(_IS_PADDED_ID)).unionByName(
        deduplicate(duplicates_df, single_scan=True)
    )


def split_by_id_uniqueness(raw_df: DataFrame) -> DuplicateSplit:
    """Split lines into those with a unique trimmed id and the rest."""
    return split_duplicates(raw_df, "trim(transaction_id)")


def to_dedup_candidates(raw_df: DataFrame) -> DataFrame:
    """Pack each raw row into a `line` struct keyed by `raw_id`, the untrimmed transaction id.

    A padded id also emits a marker row with a null `line` under its trimmed id, which flags that id's
    survivor in the same shuffle.
    """
    raw_id_sql = f"explode(if({_IS_PADDED_ID}, array(transaction_id, trim(transaction_id)), array(transaction_id))) AS raw_id"
    return raw_df.selectExpr("*", raw_id_sql).selectExpr(
        "raw_id",
        f"if(raw_id <=> transaction_id, struct({', '.join(raw_df.columns)}), NULL) AS line",
        f"{_IS_PADDED_ID} AS id_may_repeat",
    )


def select_survivors(candidates_df: DataFrame) -> DataFrame:
    """Select the minimum candidate per id. The result can be merged with later candidates, as in incremental loads.

    Partial aggregation emits one row per id per task, so a heavily skewed id costs no more than any other.
    """
    grouped = candidates_df.groupBy(*hash_prefixed_key("raw_id"))
    survivors_df = grouped.agg(
        expr("min(line) AS line"), expr("bool_or(id_may_repeat) AS id_may_repeat")
    )
    return survivors_df.select(*candidates_df.columns)


def survivors_to_raw_lines(survivors_df: DataFrame) -> DataFrame:
    """Drop marker rows and flatten the survivors back into raw columns, plus `id_may_repeat`."""
    return survivors_df.filter("line IS NOT NULL").select("line.*", "id_may_repeat")
