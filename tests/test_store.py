"""Tests that Store commits atomically and reads return the same rows regardless of folder layout."""

import random
from pathlib import Path
from unittest import mock

import pytest

from tallyhouse.schemas import BOOLEAN, STRING, INTEGER, make_schema
from tallyhouse.session import BROADCAST_BYTES_KEY
from tallyhouse.sources import parquet
from tallyhouse.sources.store import DELETED_COLUMN, Store
from tests.made_up import create_df
from tests.support import SimulatedCrash, get_physical_plan


def rows(spark, **values):
    """Create a DataFrame with one row per keyword argument. A value of None marks the key for deletion."""
    records = [
        {"key": key, "value": value, DELETED_COLUMN: value is None}
        for key, value in values.items()
    ]
    return create_df(
        spark,
        records,
        make_schema(key=STRING, value=INTEGER, **{DELETED_COLUMN: BOOLEAN}),
    ).coalesce(1)


def read_sorted_rows(spark, path, table_name="table"):
    return sorted(map(tuple, Store(spark, str(path)).read(table_name).collect()))


def test_uncommitted_changes_are_not_visible_to_readers(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.transaction():
        store.replace("table", rows(spark, a=1))
    with store.transaction():
        store.upsert("table", rows(spark, a=2), ["key"])
        store.append("log", rows(spark, a=2))
        assert read_sorted_rows(spark, tmp_path) == [("a", 1)] and "log" not in Store(
            spark, str(tmp_path)
        )
    assert (
        read_sorted_rows(spark, tmp_path)
        == read_sorted_rows(spark, tmp_path, "log")
        == [("a", 2)]
    )


def test_loads_latest_commit_from_path_with_glob_characters(spark, tmp_path):
    path = str(tmp_path / "store [1] *")
    for batch_id in range(12):
        with Store(spark, path).transaction(f"batch {batch_id}"):
            pass
    assert (Store(spark, path).version, Store(spark, path).bookmark) == (12, "batch 11")


def test_failed_transaction_does_not_leak_into_next_commit(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with pytest.raises(SimulatedCrash), store.transaction():
        store.append("table", rows(spark, a=1))
        raise SimulatedCrash
    with store.transaction():
        store.append("table", rows(spark, b=2))
    assert (
        read_sorted_rows(spark, tmp_path) == [("b", 2)]
        and len(store.unused_folders()) == 1
    )


def test_upserts_and_deletions_survive_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyhouse.sources.store.MAX_FOLDERS", 3)
    rng = random.Random(1)
    store = Store(spark, str(tmp_path))
    expected = {f"k{i}": rng.randrange(10**9) for i in range(3000)}
    initial_files = store.replace("table", rows(spark, **expected)).inputFiles()
    for step in range(7):
        changes = {
            f"k{rng.randrange(2995, 3003)}": rng.choice([step, None]) for _ in range(4)
        }
        with store.transaction():
            store.upsert("table", rows(spark, **changes), ["key"])
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert read_sorted_rows(spark, tmp_path) == sorted(expected.items())
    active_files = store.read("table").inputFiles()
    assert len({Path(file).parent for file in active_files}) <= 3
    assert set(initial_files) < set(
        active_files
    ), "small changes must not rewrite the large folder"


def test_replace_where_clears_matching_partitions_without_new_rows(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    with store.transaction():
        store.replace("table", rows(spark, a=1, b=2, c=3), partition_by=["key"])
        store.replace_where("table", rows(spark, b=20, z=0), "key BETWEEN 'b' AND 'c'")
    assert (
        read_sorted_rows(spark, tmp_path) == [("a", 1), ("b", 20)]
        and store.unused_folders() == []
    )
    with store.transaction():
        store.compact("table")
    assert read_sorted_rows(spark, tmp_path) == [("a", 1), ("b", 20)]
    assert [Path(folder).is_dir() for folder in store.unused_folders()] == [True, True]


def test_repeated_replace_where_does_not_rewrite_other_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallyhouse.sources.store.MAX_FOLDERS", 2)
    store = Store(spark, str(tmp_path))
    initial_files = store.replace(
        "table", rows(spark, a=1, b=2, c=3, d=4), partition_by=["key"]
    ).inputFiles()
    for key in "abc":
        with store.transaction():
            store.replace_where("table", rows(spark, **{key: 0}), f"key = '{key}'")
    assert read_sorted_rows(spark, tmp_path) == [("a", 0), ("b", 0), ("c", 0), ("d", 4)]
    assert set(initial_files) < set(store.read("table").inputFiles())


def test_read_matching_returns_only_current_rows_for_given_keys(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.replace("table", rows(spark, a=1, b=2, c=3))
    store.upsert("table", rows(spark, a=10, b=None), ["key"])
    assert store.read(
        "table", matching=rows(spark, a=0, b=0).select("key")
    ).collect() == [("a", 10)]


@pytest.fixture
def many_files(spark, tmp_path, as_on_a_cluster, monkeypatch):
    """Return a store with unsorted input range-partitioned into 40 files. The hot key k0500 fills 10 of them."""
    monkeypatch.setattr("tallyhouse.sources.key_ranges.ROWS_PER_FILE", 100)
    skewed_df = spark.range(4000).selectExpr(
        "format_string('k%04d', if(id < 3000, id * 7 % 3000, 500)) AS key", "0 AS value"
    )
    store = Store(spark, str(tmp_path))
    assert len(store.replace("table", skewed_df, range_by="key").inputFiles()) >= 40
    return store


def test_key_lookup_prunes_files_by_key_range(spark, many_files):
    recent_df = many_files.read(
        "table", matching=rows(spark, k2990=0, k2999=0, k3000=0, a=0).select("key")
    )
    assert (
        sorted(recent_df.collect()) == [("k2990", 0), ("k2999", 0)]
        and len(recent_df.inputFiles()) <= 2
    )
    hot_key_df = many_files.read("table", matching=rows(spark, k0500=0).select("key"))
    assert hot_key_df.count() == 1001 and len(hot_key_df.inputFiles()) <= 13
    assert (
        many_files.read("table", matching=rows(spark, z=0).select("key")).collect()
        == []
    )


def test_upsert_above_broadcast_threshold_shuffles_only_affected_files(
    spark, many_files
):
    many_files.upsert("table", rows(spark, k0001=None, k2999=5, k3000=6), ["key"])
    with mock.patch(
        "tallyhouse.sources.parquet.read_files", wraps=parquet.read_files
    ) as read_files_spy:
        table_df = many_files.read("table")
    joined_file_count, unaffected_file_count = (
        len(call.args[1]) for call in read_files_spy.call_args_list
    )
    assert joined_file_count == 2 and unaffected_file_count >= 38
    assert table_df.count() == 4000 and sorted(
        table_df.filter("value > 0").collect()
    ) == [("k2999", 5), ("k3000", 6)]


def test_read_avoids_shuffle_after_upsert_above_broadcast_threshold(
    spark, tmp_path, configure
):
    configure(BROADCAST_BYTES_KEY, "30000")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    store = Store(spark, str(tmp_path))
    store.replace(
        "table",
        spark.range(0, 20000, 1, 2).selectExpr(
            "string(id % 15000) AS key", "0 AS value"
        ),
    )
    store.upsert(
        "table",
        spark.range(0, 16000, 7).selectExpr("string(id) AS key", "1 AS value"),
        ["key"],
    )
    expected = [(str(i % 15000), 0) for i in range(20000) if i % 15000 % 7]
    expected += [(str(i), 1) for i in range(0, 16000, 7)]
    table_df = store.read("table")
    assert " Exchange" not in get_physical_plan(table_df)
    assert sorted(table_df.collect()) == sorted(expected)
    store.upsert("table", rows(spark, **{"1": None, "7": None, "8": 2}), ["key"])
    expected = [row for row in expected if row[0] not in ("1", "7", "8")] + [("8", 2)]
    assert sorted(store.read("table").collect()) == sorted(expected)


def test_key_lookup_handles_overlapping_file_ranges(
    spark, tmp_path, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr("tallyhouse.sources.key_ranges.ROWS_PER_FILE", 2)
    store = Store(spark, str(tmp_path))
    store.replace(
        "table",
        rows(spark, **dict.fromkeys("axbcdeyz", 0)),
        range_by="key",
        keep_order=True,
    )
    for key, expected_file_count in {"x": 1, "d": 2, "z": 1}.items():
        matched_df = store.read("table", matching=rows(spark, **{key: 0}).select("key"))
        assert (
            matched_df.collect() == [(key, 0)]
            and len(matched_df.inputFiles()) == expected_file_count
        )


def test_partitioned_write_creates_one_file_per_small_partition(spark, tmp_path):
    monthly_df = spark.range(0, 1000, 1, 8).selectExpr("string(id % 5) AS month", "id")
    assert (
        len(
            Store(spark, str(tmp_path))
            .replace("table", monthly_df, partition_by=["month"])
            .inputFiles()
        )
        == 5
    )


def test_rejects_concurrent_writer_and_schema_mismatch(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    with first_writer.transaction():
        first_writer.replace("table", rows(spark, a=1))
    with pytest.raises(FileExistsError), second_writer.transaction():
        second_writer.replace("table", rows(spark, a=2))
    with pytest.raises(ValueError, match="has the columns"):
        first_writer.append("table", rows(spark, b=1).drop("value"))
