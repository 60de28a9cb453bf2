"""Update stored totals incrementally by applying deltas instead of recomputing them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.functions.money import decimal_total
from tallyhouse.operators.grouping import aggregate
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.store import DELETED_COLUMN, Store

# Net change in a group's amounts from added and replaced rows, as aggregate expressions over `MergeResult.signed`.
AMOUNT_DELTAS = {
    name: decimal_total(f"sign * {name}") for name in ("revenue", "profit")
}


def add_to_totals(
    store: Store,
    table: str,
    deltas: DataFrame,
    key_columns: Sequence[str],
    size: str,
    greatest: Sequence[str] = (),
) -> DataFrame:
    """Apply `deltas` (one row per group) to the stored totals. Only the affected groups are upserted and returned.

    Non-key columns are summed, except those in `greatest`, which keep their maximum. A group is
    deleted when its count column, named by `size`, drops to 0.
    """
    totals_df = deltas
    if table in store:
        deltas = materialize(deltas)
        combined_df = deltas.unionByName(
            store.read(table, matching=deltas.select(*key_columns))
        )
        metric_columns = [name for name in deltas.columns if name not in key_columns]
        totals_df = aggregate(
            combined_df,
            key_columns,
            **{
                name: f"{'max' if name in greatest else 'sum'}({name})"
                for name in metric_columns
            },
        )
    return store.upsert(
        table, totals_df.withColumn(DELETED_COLUMN, col(size) == 0), key_columns
    )
