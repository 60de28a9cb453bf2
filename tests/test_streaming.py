"""Tests on a synthetic feed that streams match batch results regardless of batching and resume after a restart."""

from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.catalog import JOBS
from tallyhouse.plain_sql import load_statements
from tallyhouse.schemas import FEED_SCHEMA, RAW_SALES_SCHEMA
from tallyhouse.sources.store import Store
from tallyhouse.streaming import feed, steps
from tests.made_up import make_message, generate_edge_case_tables, write_parquet
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    run_concurrently,
    stopping_before_commit,
)

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]


@pytest.fixture(scope="module")
def resumed_streams(spark, odd_dir, tmp_path_factory):
    tables = generate_edge_case_tables()
    root = tmp_path_factory.mktemp("streams")

    def run_and_verify_job(name: str) -> int:
        data_dir = root / name / "data"
        write_parquet(
            data_dir / "raw_transactions.parquet",
            tables["raw_transactions"],
            RAW_SALES_SCHEMA,
        )
        for run in range(3):
            write_parquet(
                data_dir / f"transaction_feed.parquet/{run}.parquet",
                tables["transaction_feed"][run::3],
                FEED_SCHEMA,
            )
            result_df = JOBS[name](
                spark, str(data_dir), output=str(root / name / "store")
            )
        return assert_matches_sql(result_df, load_statements()[name], odd_dir)

    return run_concurrently(run_and_verify_job, STREAMING_JOBS)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_out_of_order_feed_across_runs_matches_batch_result(resumed_streams, name):
    assert resumed_streams[name].result() > 0


def test_batch_is_applied_exactly_once_on_crash_before_or_after_commit(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))

    def run_stream():
        return feed.process_available_messages(
            str(tmp_path / "feed"), store, steps.watch_health, files_per_batch=1
        )

    def commit_and_crash(store, bookmark, original_commit=Store._commit):
        original_commit(store, bookmark)
        raise SimulatedCrash

    for i in (1, 2):
        write_parquet(
            tmp_path / "feed" / f"{i}.parquet",
            [make_message(0, "a"), make_message(i, "b")],
            FEED_SCHEMA,
        )
    with stopping_before_commit(StreamingQueryException):
        run_stream()
    with mock.patch.object(Store, "_commit", commit_and_crash), pytest.raises(
        StreamingQueryException
    ):
        run_stream()
    (daily_health,) = run_stream().read(steps.FEED_HEALTH_TABLE).collect()
    assert (daily_health.deliveries, daily_health.messages) == (4, 3)


def test_invalid_messages_are_quarantined_once_with_raw_values(spark, tmp_path):
    source_dir = tmp_path / "feed"
    store = Store(spark, str(tmp_path / "store"))
    write_parquet(
        source_dir / "1.parquet",
        [make_message(1, "a"), make_message(2, " b ", quantity=-1)],
        FEED_SCHEMA,
    )
    query = feed.start(
        feed.read_feed_stream(spark, str(source_dir)),
        store,
        steps.curate_messages,
        interval="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        write_parquet(
            tmp_path / "2.parquet",
            [make_message(2, " b ", quantity=-1), make_message(3, "c")],
            FEED_SCHEMA,
        )
        (source_dir / "2.parquet").hardlink_to(tmp_path / "2.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(
        row.message_id for row in store.read(steps.MESSAGES_TABLE).collect()
    ) == [1, 3]
    assert store.read(steps.QUARANTINE_TABLE).select(
        "transaction_id", "reason"
    ).collect() == [(" b ", "quantity")]


def test_message_is_late_only_when_delay_exceeds_one_day(spark, tmp_path):
    write_parquet(
        tmp_path / "feed.parquet",
        [make_message(1, "a", delay=86400), make_message(2, "a", delay=86400.000001)],
        FEED_SCHEMA,
    )
    store = Store(spark, str(tmp_path / "store"))
    feed.process_available_messages(
        str(tmp_path / "feed.parquet"), store, steps.count_hourly_statuses
    )
    assert [
        row.message_id for row in store.read(steps.LATE_MESSAGES_TABLE).collect()
    ] == [2]
    assert [
        row.messages for row in store.read(steps.HOURLY_STATUS_TABLE).collect()
    ] == [1]
