"""Size and skew estimates that operators use to choose an execution strategy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    StringType,
    StructType,
)

from tallyhouse.session import get_broadcast_threshold
from tallyhouse.sources.scratch import materialize

MAX_FREQUENT_KEYS = 1000

_BYTES_PER_ROW = 32
_BYTES_PER_VALUE = 8


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a stored or checkpointed table's uncompressed size is within the session's broadcast threshold."""
    size_exprs = [
        str(_BYTES_PER_ROW),
        *(_size_of(f"`{field.name}`", field.dataType) for field in df.schema),
    ]
    (total_bytes,) = df.selectExpr(
        f"coalesce(sum({' + '.join(size_exprs)}), 0)"
    ).first()
    return total_bytes <= get_broadcast_threshold(df.sparkSession)


def estimated_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate without running a job. For file sources this is the total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def frequent_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the `hash`, estimated `count` and `share` of the top `MAX_FREQUENT_KEYS` keys, using a bounded sketch."""
    top_k_expr = (
        f"approx_top_k(xxhash64({', '.join(key_cols)}), {MAX_FREQUENT_KEYS}) AS leaders"
    )
    counts = df.selectExpr(top_k_expr, "count(*) AS total").selectExpr(
        "inline(leaders) AS (hash, count)", "total"
    )
    return materialize(counts.withColumn("share", col("count") / col("total")))


def _size_of(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's in-row size in bytes."""
    if isinstance(data_type, StringType | BinaryType):
        size_expr = f"octet_length({expr})"
    elif isinstance(data_type, StructType):
        size_expr = " + ".join(
            _size_of(f"{expr}.`{field.name}`", field.dataType) for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        size_expr = f"aggregate({expr}, 0L, (so_far, element) -> so_far + {_size_of('element', data_type.elementType)})"
    else:
        size_expr = str(
            2 * _BYTES_PER_VALUE if isinstance(data_type, DecimalType) else 0
        )
    return f"{_BYTES_PER_VALUE} + coalesce({size_expr}, 0)"
