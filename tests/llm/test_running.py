"""Tests for running reports from the CLI and recovering from stage retries."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from tallyhouse.llm.__main__ import REPORTS, main
from tests.support import assert_same_rows
from tests.test_executor_loss import (
    INITIAL_DELAY_SECONDS,
    BACKOFF_FACTOR,
    simulate_executor_loss,
)


def test_cli_writes_report(spark, corpus_dir, corpus, tmp_path):
    main(["secret_report", "--data", corpus_dir, "--save", str(tmp_path / "report")])
    assert len(REPORTS) == 10 and spark.read.parquet(
        str(tmp_path / "report")
    ).count() == len(corpus)


@pytest.mark.parametrize("name", ["shard_manifest", "language_model_scores"])
def test_report_recovers_from_lost_shuffle_outputs(
    spark, small_dir, as_on_a_cluster, name
):
    def run_report() -> list:
        return REPORTS[name](spark, small_dir).collect()

    expected = run_report()
    delay_seconds = INITIAL_DELAY_SECONDS
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(run_report)
        while wait([future], timeout=delay_seconds).not_done:
            simulate_executor_loss(spark)
            delay_seconds *= BACKOFF_FACTOR
    assert_same_rows(future.result(), expected)
