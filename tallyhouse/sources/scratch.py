"""Scratch storage for intermediate results in the cluster's shared checkpoint directory.

Data written there survives executor loss and truncates the lineage of iterative jobs.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_application_folders: dict[str, str] = {}


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, setting it if needed. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _create_local_scratch_root(spark))
    return configured_dir or sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory to avoid recomputing it.

    Spark cleans up unreferenced checkpoints if `spark.cleaner.referenceTracking.cleanCheckpoints` is enabled.
    """
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root. Data written there is deleted on application exit."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        _application_folders[app_id] = files.create_temporary_folder(
            spark, get_scratch_root(spark)
        )
    return f"{_application_folders[app_id]}/{prefix}-{uuid.uuid4().hex[:12]}"


def temporary_scratch_dir(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager that creates a directory under the scratch root and deletes it on exit."""
    return files.temporary_folder(spark, get_scratch_root(spark))


def _create_local_scratch_root(spark: SparkSession) -> str:
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return files.create_temporary_folder(spark, f"file:{tempfile.gettempdir()}")
