"""Split out rows with unique keys so they can skip the deduplication shuffle."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tallyhouse.operators.sizes import estimated_bytes, fits_broadcast
from tallyhouse.session import get_broadcast_threshold
from tallyhouse.sources.scratch import materialize

# If 1% of keys are duplicated, a source this many times the broadcast threshold has too many duplicates to broadcast.
_SOURCE_TO_BROADCAST_RATIO = 100


class DuplicateSplit(NamedTuple):
    """Rows with a known `unique` key, and possible duplicates in `others`. Rows sharing a key stay together."""

    unique: DataFrame
    others: DataFrame


def split_duplicates(df: DataFrame, key: str) -> DuplicateSplit:
    """Split a columnar table into unique rows and possible duplicates by `key`, a SQL expression.

    Duplicates are detected by shuffling an 8-byte hash per row. If the duplicate hashes can be broadcast,
    both outputs are filtered scans. Otherwise all rows go to `others`. Detection is skipped entirely when
    the source is so large that the hashes are unlikely to fit.
    """
    if estimated_bytes(df) > _SOURCE_TO_BROADCAST_RATIO * get_broadcast_threshold(
        df.sparkSession
    ):
        return DuplicateSplit(df.filter("false"), df)
    hashed = df.selectExpr("*", f"xxhash64({key}) AS _hash")
    duplicates = materialize(
        hashed.groupBy("_hash").count().filter("count > 1").drop("count")
    )
    if not fits_broadcast(duplicates):
        return DuplicateSplit(df.filter("false"), df)
    duplicates = broadcast(duplicates)
    return DuplicateSplit(
        *(
            hashed.join(duplicates, "_hash", how).drop("_hash")
            for how in ("left_anti", "left_semi")
        )
    )
