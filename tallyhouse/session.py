"""Spark configuration keys and recommended settings. The library works with any SparkSession."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

BROADCAST_BYTES_KEY = "spark.tallyhouse.broadcastBytes"
WINDOW_ROWS_KEY = "spark.tallyhouse.windowRows"
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

RECOMMENDED_SETTINGS = {
    # Clean up checkpoints that are no longer referenced. Required for long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Dashboards repeatedly run more small query plans than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes building plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # String batches are copied several times off-heap and in Python, and neither releases memory once allocated.
    ARROW_BATCH_BYTES_KEY: "1m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder with the recommended settings. Master, sizing and shared directory are left to the cluster."""
    return SparkSession.builder.appName("tallyhouse").config(map=RECOMMENDED_SETTINGS)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the recommended Arrow batch size for the rest of the session, unless one is already configured."""
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(
            ARROW_BATCH_BYTES_KEY, RECOMMENDED_SETTINGS[ARROW_BATCH_BYTES_KEY]
        )


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup when each query ends, instead of waiting for driver garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(128 * 2**20)))


def get_max_window_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows in a group that a single task may sort."""
    return int(spark.conf.get(WINDOW_ROWS_KEY, "50000"))
