"""Tests that stored tables stay correct across incremental, repeated and interrupted loads, using synthetic data."""

from dataclasses import replace
from datetime import timedelta

import pytest

from tallyhouse.catalog import JOBS
from tallyhouse.curation.cleaning import curate
from tallyhouse.curation.rules import STANDARD_RULES
from tallyhouse.curation.sales import clean_exports
from tallyhouse.maintenance import backfill, daily_totals, history, landing, merging
from tallyhouse.schemas import CLEANED_SALES_SCHEMA, FEED_SCHEMA
from tallyhouse.session import BROADCAST_BYTES_KEY
from tallyhouse.sources.csv_files import read_sales_csv
from tallyhouse.sources.store import Store
from tests.made_up import (
    FEED_START,
    create_df,
    make_sales_line,
    make_message,
    create_clean_sales_df,
    write_csv,
    write_tables,
)
from tests.support import (
    assert_same_rows,
    capture_shuffle_bytes,
    stopping_before_commit,
)


def test_merge_upserts_latest_valid_message_idempotently(spark, tmp_path):
    def open_store():
        return Store(spark, str(tmp_path))

    def read_stored_rows():
        return sorted(
            map(
                tuple,
                open_store()
                .read(merging.SALES_TABLE)
                .select("transaction_id", "quantity")
                .collect(),
            )
        )

    store = open_store()
    with store.transaction():
        merging.seed_sales(
            store,
            create_clean_sales_df(
                spark,
                make_sales_line("twin"),
                make_sales_line("twin "),
                make_sales_line("untouched"),
            ),
        )
    messages = [
        make_message(1, "twin", hours=5, quantity=3),
        make_message(2, " twin", hours=5, quantity=4),
        make_message(3, "twin", hours=9, quantity=0),
        make_message(4, "new", quantity=5),
    ]
    feed_df = create_df(spark, messages, FEED_SCHEMA)
    with stopping_before_commit():
        merging.merge_feed(open_store(), feed_df)
    assert read_stored_rows() == [("twin", 2), ("twin", 2), ("untouched", 2)]

    assert merging.merge_feed(open_store(), feed_df) == (1, 1)
    assert merging.merge_feed(
        open_store(),
        feed_df.union(
            create_df(spark, [make_message(9, "twin", hours=1)], FEED_SCHEMA)
        ),
    ) == (0, 0)
    assert read_stored_rows() == [("new", 5), ("twin", 4), ("untouched", 2)]


def test_initial_load_shuffles_little_more_than_id_hashes(spark, tmp_path, configure):
    configure(BROADCAST_BYTES_KEY, "10000")
    write_csv(
        tmp_path / "exports" / "1.csv",
        [make_sales_line(f"T{i % 5000}") for i in range(5010)],
    )
    store = Store(spark, str(tmp_path / "store"))
    with capture_shuffle_bytes(spark) as shuffle_bytes:
        assert (
            merging.initialize_sales_store(
                store, clean_exports(spark, str(tmp_path / "exports"))
            )
            == 5000
        )
    assert sum(shuffle_bytes) < 20 * 5000


def test_jobs_sharing_a_store_preserve_its_sales(spark, tmp_path):
    tables = {
        "raw_transactions": [make_sales_line("a"), make_sales_line("b")],
        "transaction_feed": [make_message(1, "a", quantity=4)],
    }
    data_dir = write_tables(tmp_path / "data", **tables)
    store_path = str(tmp_path / "store")
    merged_rows = JOBS["merge_feed_into_sales"](
        spark, data_dir, output=store_path
    ).collect()
    for job in ("refresh_daily_totals", "stream_revenue_trend"):
        assert [
            row.revenue
            for row in JOBS[job](spark, data_dir, output=store_path).collect()
        ] == [540]
    assert_same_rows(
        JOBS["merge_feed_into_sales"](spark, data_dir, output=store_path).collect(),
        merged_rows,
    )

    with pytest.raises(ValueError, match="already holds"):
        merging.seed_sales(
            Store(spark, store_path), create_clean_sales_df(spark, make_sales_line("c"))
        )
    with pytest.raises(ValueError, match="not loaded file by file"):
        landing.load_new_files(Store(spark, store_path), data_dir)
    with pytest.raises(ValueError, match="needs another store"):
        JOBS["stream_feed_health"](spark, data_dir, output=store_path)


def test_feed_message_overrides_landed_row_regardless_of_arrival_order(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    landing_dir = tmp_path / "landing"
    write_csv(
        landing_dir / "1.csv", [make_sales_line("early"), make_sales_line("untouched")]
    )
    landing.load_new_files(store, str(landing_dir))
    feed_df = create_df(
        spark,
        [make_message(1, "early", quantity=3), make_message(2, "late", quantity=4)],
        FEED_SCHEMA,
    )
    assert merging.merge_feed(store, feed_df) == (1, 1)
    write_csv(landing_dir / "2.csv", [make_sales_line("late ")])
    landing.load_new_files(store, str(landing_dir))
    current_df = merging.read_current_sales(store).select("transaction_id", "quantity")
    assert sorted(current_df.collect()) == [("early", 3), ("late", 4), ("untouched", 2)]


def test_date_correction_rewrites_only_affected_daily_totals(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    daily_totals.build(
        store,
        create_clean_sales_df(
            spark,
            make_sales_line("moves"),
            make_sales_line("stays", order_date="2025-01-01"),
        ),
    )
    initial_files = set(store.read(daily_totals.DAILY_TOTALS_TABLE).inputFiles())
    feed_df = create_df(
        spark,
        [make_message(1, "moves", order_date="2025-03-11", quantity=4)],
        FEED_SCHEMA,
    )

    def refresh_totals():
        totals = daily_totals.refresh(store, feed_df).collect()
        return sorted(
            (str(row.order_date), row.revenue, row.revenue_change) for row in totals
        )

    assert refresh_totals() == [("2025-01-01", 180, 0), ("2025-03-11", 360, 360)]
    written_df = spark.read.parquet(
        *set(store.read(daily_totals.DAILY_TOTALS_TABLE).inputFiles()) - initial_files
    )
    assert sorted(str(row.order_date) for row in written_df.collect()) == [
        "2025-03-10",
        "2025-03-11",
    ]
    assert refresh_totals() == [("2025-01-01", 180, 0), ("2025-03-11", 360, 0)]


def test_backfill_overwrites_only_requested_months(spark, tmp_path):
    lines = [
        make_sales_line(
            "before", order_date="2025-01-31", customer_segment="Government"
        ),
        make_sales_line(
            "gained", order_date="2025-02-01", customer_segment="Government"
        ),
        make_sales_line("lost", order_date="2025-03-31"),
        make_sales_line("after", order_date="2025-04-01"),
        make_sales_line(
            "before", order_date="2025-02-02", customer_segment="Government"
        ),
    ]
    raw_df = create_df(spark, lines)
    rules = replace(STANDARD_RULES, segments=("Government",))

    def read_stored_ids():
        return sorted(
            row.transaction_id
            for row in Store(spark, str(tmp_path))
            .read(backfill.MONTHLY_SALES_TABLE)
            .collect()
        )

    backfill.write_monthly_partitions(Store(spark, str(tmp_path)), curate(raw_df))
    with stopping_before_commit():
        backfill.rebuild_months(
            Store(spark, str(tmp_path)), raw_df, "2025-02", "2025-03", rules
        )
    assert read_stored_ids() == ["after", "lost"]
    for _ in range(2):
        backfill.rebuild_months(
            Store(spark, str(tmp_path)), raw_df, "2025-02", "2025-03", rules
        )
        assert read_stored_ids() == ["after", "gained"]
    with pytest.raises(ValueError, match="range of months"):
        backfill.rebuild_months(
            Store(spark, str(tmp_path)), raw_df, "2025-03", "2025-2", rules
        )


def test_late_message_is_inserted_between_existing_versions(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    first = make_message(1, "a", hours=0, quantity=2)
    last = make_message(2, "a", hours=10, quantity=4)
    history.record_versions(
        store,
        create_df(spark, [first, last, make_message(3, "b", hours=20)], FEED_SCHEMA),
    )
    history.record_versions(
        store,
        create_df(
            spark, [make_message(4, "a", hours=5, quantity=3), first], FEED_SCHEMA
        ),
    )
    versions_df = store.read(history.HISTORY_TABLE)
    assert sorted(
        map(
            tuple,
            versions_df.select(
                "transaction_id", "version", "message_id", "is_current"
            ).collect(),
        )
    ) == [
        ("a", 1, 1, False),
        ("a", 2, 4, False),
        ("a", 3, 2, True),
        ("b", 1, 3, True),
    ]
    for hours, expected in {-1: [], 4: [1], 5: [4], 10: [2]}.items():
        snapshot_df = history.as_of(versions_df, FEED_START + timedelta(hours=hours))
        assert [row.message_id for row in snapshot_df.collect()] == expected


EXPORTS = {
    "a+1 [x].csv": [
        make_sales_line("both"),
        make_sales_line("displaced"),
        make_sales_line("twin"),
        make_sales_line(None),
    ],
    "day 2/b%20é.csv": [
        make_sales_line("both"),
        make_sales_line("displaced", order_date=""),
        make_sales_line("twin "),
        make_sales_line("own"),
    ],
    "header only.csv": [],
}


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 1, 0]])
def test_incremental_load_matches_full_load(spark, tmp_path, order):
    landing_dir = tmp_path / "landing zone"
    store_path = str(tmp_path / "store")
    for name in [list(EXPORTS)[index] for index in order]:
        write_csv(landing_dir / name, EXPORTS[name])
        assert landing.load_new_files(Store(spark, store_path), str(landing_dir)) == 1
    store = Store(spark, store_path)
    full_load_df = curate(read_sales_csv(spark, str(landing_dir)))
    assert_same_rows(
        store.read(merging.LANDED_SALES_TABLE)
        .select(*CLEANED_SALES_SCHEMA.names)
        .collect(),
        full_load_df.collect(),
    )
    assert_same_rows(
        landing.file_report(store).drop("revenue").collect(),
        zip(EXPORTS, [4, 4, 0], [2, 2, 0], strict=True),
    )


def test_interrupted_load_resumes_and_skips_loaded_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    store_path = tmp_path / "store"
    for name in "ab":
        write_csv(landing_dir / f"{name}.csv", [make_sales_line(name)])
    with stopping_before_commit():
        landing.load_new_files(Store(spark, str(store_path)), str(landing_dir))
    assert (
        landing.load_new_files(
            Store(spark, str(store_path)), str(landing_dir), files_per_commit=1
        )
        == 2
    )

    write_csv(
        landing_dir / "a.csv",
        [make_sales_line("would show if the file were read again")],
    )
    files_before = sorted(store_path.rglob("*"))
    assert landing.load_new_files(Store(spark, str(store_path)), str(landing_dir)) == 0
    assert sorted(store_path.rglob("*")) == files_before
    assert sorted(
        row.transaction_id
        for row in Store(spark, str(store_path))
        .read(merging.LANDED_SALES_TABLE)
        .collect()
    ) == ["a", "b"]
