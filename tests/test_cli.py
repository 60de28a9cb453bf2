"""End-to-end tests of the CLI commands on synthetic files."""

import json
from pathlib import Path

import pytest

from tallyhouse.catalog import JOBS
from tallyhouse.cli import main
from tallyhouse.curation.sales import load_sales
from tallyhouse.plans.serving import VIEWS, ServedSales
from tallyhouse.schemas import FEED_SCHEMA, RAW_LEDGER_SCHEMA
from tests.made_up import (
    make_ledger_entry,
    make_sales_line,
    make_message,
    write_csv,
    write_parquet,
)
from tests.support import assert_same_rows, run_concurrently


@pytest.fixture
def run(spark, capsys):
    def run_cli(*arguments, status: int = 0) -> str:
        assert main(list(map(str, arguments))) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_cli


def test_every_job_is_listed_with_description(run):
    assert [
        line.split()[0] for line in run("list").splitlines() if line.endswith(".")
    ] == list(JOBS)


def test_every_job_is_documented():
    document = (Path(__file__).parents[1] / "JOBS.md").read_text("utf-8")
    assert [name for name in JOBS if f"| `{name}` |" not in document] == []


def test_loaded_csv_feeds_page_and_streaming_trend(run, tmp_path):
    source_path = write_csv(
        tmp_path / "sales.csv",
        [
            make_sales_line("a"),
            make_sales_line("b", region="West"),
            make_sales_line("c", quantity=0),
        ],
    )
    sales_dir = tmp_path / "sales"
    store_dir = tmp_path / "store"
    assert "2 sales lines" in run(
        "load", "--source", source_path, "--output", sales_dir
    )
    page = json.loads(run("page", "regions", "--sales", sales_dir, "--region", "west"))
    assert [
        (record["region"], record["revenue"]) for record in page["region_performance"]
    ] == [("West", 180)]

    write_parquet(
        tmp_path / "feed" / "1.parquet", [make_message(1, "a", quantity=4)], FEED_SCHEMA
    )
    run(
        "follow",
        "trend",
        "--source",
        tmp_path / "feed",
        "--store",
        store_dir,
        "--sales",
        sales_dir,
    )
    assert len(run("compact", "trend", "--store", store_dir).splitlines()) == 2
    assert "|2025-03|540.00" in run("show", "trend", "--store", store_dir)


@pytest.mark.parametrize("load", ["load", "load-new"])
def test_merged_corrections_update_pages_and_views_without_recleaning(
    run, tmp_path, load
):
    store_dir = tmp_path / "store"
    export_path = tmp_path / "exports" / "sales.csv"
    write_csv(
        export_path,
        [
            make_sales_line("a"),
            make_sales_line("b", region="West", payment_method="upi"),
        ],
    )
    run(load, "--source", export_path.parent, "--store", store_dir)
    write_csv(export_path, [])
    write_parquet(
        tmp_path / "feed.parquet", [make_message(1, "a", quantity=4)], FEED_SCHEMA
    )
    assert "updated 1" in run(
        "merge", "--source", tmp_path / "feed.parquet", "--store", store_dir
    )

    assert (
        json.loads(
            run("page", "dashboard", "--store", store_dir, "--region", "south", "West")
        )["kpis"]["revenue"]
        == 360
    )
    records = json.loads(
        run("view", "payment_performance", "--store", store_dir, "--json")
    )
    assert [(record["payment_method"], record["revenue"]) for record in records] == [
        ("Card", 360),
        ("UPI", 180),
    ]
    assert "No table sales" in run(
        "view", "discount_bands", "--store", tmp_path / "absent", status=2
    )


def test_views_served_from_published_sales_match_job_output(run, spark, tmp_path):
    write_csv(
        tmp_path / "data" / "raw_transactions.csv",
        [make_sales_line("a"), make_sales_line("b", region="West", product_id="P-2")],
    )
    run("load", "--source", tmp_path / "data", "--output", tmp_path / "sales")
    served_sales = ServedSales.published(spark, str(tmp_path / "sales"))
    load_sales(spark, str(tmp_path / "data"))

    def assert_view_matches_job(name: str) -> None:
        assert_same_rows(
            served_sales.view(name).collect(),
            JOBS[name](spark, str(tmp_path / "data")).collect(),
        )

    for future in run_concurrently(assert_view_matches_job, VIEWS).values():
        future.result()
    options = [
        "--sales",
        tmp_path / "sales",
        "--region",
        "west",
        "--sort-by",
        "profit",
        "--json",
    ]
    assert [
        record["product_id"]
        for record in json.loads(run("view", "top_products", *options))
    ] == ["P-2"]
    assert "takes no sort_by" in run("view", "monthly_sales", *options, status=2)


def test_json_output_includes_all_rows_unless_limited(run, small_dir):
    assert (
        len(json.loads(run("run", "dashboard_document", "--data", small_dir, "--json")))
        == 268
    )
    assert (
        len(
            json.loads(
                run("run", "monthly_sales", "--data", small_dir, "--json", "--rows", 3)
            )
        )
        == 3
    )


def test_ledger_and_incremental_loads_report_their_counts(run, tmp_path):
    ledger_path = write_csv(
        tmp_path / "ledger.csv",
        [make_ledger_entry("a"), make_ledger_entry("")],
        RAW_LEDGER_SCHEMA.names,
    )
    assert "1 ledger entries" in run(
        "publish-ledger", "--source", ledger_path, "--output", tmp_path / "out"
    )
    write_csv(tmp_path / "landing" / "a.csv", [make_sales_line("a")])
    assert "1 new files" in run(
        "load-new", "--source", tmp_path / "landing", "--store", tmp_path / "store"
    )


def test_job_accepts_filters_and_options(run, spark, small_dir, tmp_path):
    options = [
        "--category",
        "clothing",
        "--sort-by",
        "profit",
        "--limit",
        2,
        "--save",
        tmp_path / "top",
    ]
    run("run", "top_products", "--data", small_dir, *options)
    saved_df = spark.read.parquet(str(tmp_path / "top"))
    assert (
        saved_df.select("sort_by", "category").collect() == [("profit", "Clothing")] * 2
    )


def test_jobs_read_csv_and_output_json(run, tmp_path):
    write_csv(
        tmp_path / "raw_transactions.csv",
        [
            make_sales_line("a", sub_category=""),
            make_sales_line("a"),
            make_sales_line("b", quantity="4 pcs"),
        ],
    )
    write_csv(
        tmp_path / "ledger_entries.csv",
        [make_ledger_entry("a")],
        RAW_LEDGER_SCHEMA.names,
    )
    (record,) = json.loads(
        run("run", "subcategory_performance", "--data", tmp_path, "--json")
    )
    assert (record["sub_category"], record["orders"], record["profit_margin"]) == (
        None,
        1,
        44.44,
    )
    records = json.loads(
        run("run", "combine_sales_and_ledger", "--data", tmp_path, "--json")
    )
    assert {record["category"]: record["total_revenue"] for record in records} == {
        "Furniture": 180,
        "Toys": 27,
    }


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["overview_kpis", "--start-date", "May"], "not a date"),
        (["top_customers", "--limit", "51"], "1 to 50"),
        (["filter_options", "--region", "South"], "takes no filters"),
        (["load_status", "--data", "absent"], "Source not found"),
    ],
)
def test_rejects_invalid_arguments(run, small_dir, arguments, complaint):
    assert complaint in run("run", "--data", small_dir, *arguments, status=2)
