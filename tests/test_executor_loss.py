"""Test that jobs sensitive to partitioning return the same result when stages are recomputed."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from tallyhouse.catalog import JOBS
from tests.support import assert_same_rows

# Back off between executor losses so Spark has time to recompute the affected stages.
INITIAL_DELAY_SECONDS = 0.1
BACKOFF_FACTOR = 1.3


def simulate_executor_loss(spark) -> None:
    """Unregister the shuffle outputs of the local session's only executor, as Spark does on executor loss."""
    spark_env = spark.sparkContext._jsc.env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize(
    "name",
    [
        "quarantine_rejects",
        "product_abc_classes",
        "request_log_kpis",
        "sample_sales_preview",
        "transaction_history",
    ],
)
def test_job_recovers_from_lost_shuffle_outputs(spark, odd_dir, as_on_a_cluster, name):
    def run_job() -> list:
        return JOBS[name](spark, odd_dir).collect()

    expected = run_job()
    delay_seconds = INITIAL_DELAY_SECONDS
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(run_job)
        while wait([future], timeout=delay_seconds).not_done:
            simulate_executor_loss(spark)
            delay_seconds *= BACKOFF_FACTOR
    assert_same_rows(future.result(), expected)
