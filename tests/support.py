"""Test helpers for overriding Spark configuration, injecting failures and comparing job results."""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from functools import cache
from pathlib import Path
from unittest import mock

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plain_sql import load_statements
from tallyhouse.session import BROADCAST_BYTES_KEY, WINDOW_ROWS_KEY
from tallyhouse.sources.store import Store

PYTHON_OPERATOR_PATTERN = "Python|Arrow|Pandas"


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_before_commit(surfaces_as: type[Exception] = SimulatedCrash):
    """Simulate a crash after the enclosed job writes all its data but before it commits."""
    with mock.patch.object(Store, "_commit", side_effect=SimulatedCrash), pytest.raises(
        surfaces_as
    ):
        yield


@contextmanager
def setting(spark: SparkSession, name: str, value: str):
    """Temporarily override a Spark session config value."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)
        if previous_value is not None:
            spark.conf.set(name, previous_value)


@contextmanager
def like_large_data(spark: SparkSession):
    """Force large-data code paths on small inputs: multiple partitions, hot keys and no broadcasts."""
    with (
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "50"),
        setting(spark, BROADCAST_BYTES_KEY, "-1"),
        setting(spark, WINDOW_ROWS_KEY, "3"),
    ):
        yield


def run_concurrently(
    check: Callable[[str], object], names: Iterable[str]
) -> dict[str, Future]:
    """Run `check` for each name concurrently, since small jobs leave most cores idle. The futures capture any exceptions."""
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(check, name) for name in names}


@cache
def cleaned_in_pandas(data_dir: str):
    """Return the cleaned sales for `data_dir` as a pandas DataFrame, computed with DuckDB instead of Spark."""
    return run_duckdb_sql(load_statements()["curate_sales"], data_dir).to_pandas()


def run_duckdb_sql(sql: str, data_dir: str):
    """Run a DuckDB query against the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            source = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(source)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that `df` matches the SQL result, in order if the query ends with ORDER BY. Return the row count."""
    expected = run_duckdb_sql(sql, data_dir)
    assert df.columns == expected.column_names
    ordered = sql.strip().splitlines()[-1].startswith("ORDER BY")
    assert_same_rows(
        df.collect(),
        [tuple(row.values()) for row in expected.to_pylist()],
        ordered=ordered,
    )
    return len(expected)


def assert_same_rows(actual, expected, *, ordered: bool = False) -> None:
    """Assert that two collections of rows are equal, comparing floats with a tolerance of 1e-11."""
    actual, expected = (
        [tuple(map(_normalize_value, row)) for row in rows]
        for rows in (actual, expected)
    )
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} is not {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by `explain`."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def executed_plans(spark: SparkSession):
    """Yield a list populated on exit with all physical plans executed in the block, including writes and checkpoints."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def list_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return [executions.apply(i) for i in range(executions.size())]

    last_execution_id = max(
        (execution.executionId() for execution in list_executions()[-1:]), default=-1
    )
    yield plans
    plans += [
        execution.physicalPlanDescription()
        for execution in list_executions()
        if execution.executionId() > last_execution_id
    ]
    assert plans


def capture_shuffle_bytes(spark: SparkSession):
    """Capture the shuffle write bytes of each stage in the block. The yielded list is populated on exit."""
    return _capture_stage_metric(spark, lambda stage: stage.shuffleWriteBytes())


def capture_rows_written(spark: SparkSession):
    """Capture the shuffle plus output row count of each stage in the block. The yielded list is populated on exit."""
    return _capture_stage_metric(
        spark, lambda stage: stage.shuffleWriteRecords() + stage.outputRecords()
    )


@contextmanager
def _capture_stage_metric(spark: SparkSession, figure: Callable):
    sc, metrics = spark.sparkContext, []
    status_store = sc._jsc.sc().statusStore()

    def list_stages() -> list:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        no_quantiles = sc._gateway.new_array(sc._jvm.double, 0)
        return status_store.stageList(
            None, False, False, no_quantiles, sc._jvm.java.util.ArrayList()
        )

    previous_stages = list_stages()
    last_stage_id = (
        previous_stages.head().stageId() if previous_stages.nonEmpty() else -1
    )
    yield metrics
    stages_newest_first = list_stages().iterator()
    while (
        stages_newest_first.hasNext()
        and (stage := stages_newest_first.next()).stageId() > last_stage_id
    ):
        metrics.append(figure(stage))
    assert metrics


def _normalize_value(value):
    return round(value.timestamp() * 1e6) if isinstance(value, datetime) else value


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)
        for value in row
    ]
