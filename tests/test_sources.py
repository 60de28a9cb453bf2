"""Tests for CSV input, Parquet and JSON output, and scratch space. All files, including malformed ones, are synthetic."""

import hashlib
import json
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest

from tallyhouse.curation import ledger
from tallyhouse.curation.sales import (
    export_sales,
    load_exports,
    publish_sales,
    read_published_sales,
)
from tallyhouse.maintenance.landing import load_new_files
from tallyhouse.schemas import RAW_LEDGER_SCHEMA, RAW_COLUMNS
from tallyhouse.sources.csv_files import read_csv_cells, read_sales_csv
from tallyhouse.sources.scratch import materialize, new_scratch_path, get_scratch_root
from tallyhouse.sources.store import Store
from tests.made_up import (
    NAN,
    make_ledger_entry,
    create_df,
    make_sales_line,
    create_clean_sales_df,
    write_csv,
)
from tests.support import assert_same_rows, get_physical_plan


def make_csv_line(transaction_id: str, **overrides: str) -> str:
    return ",".join(map(str, make_sales_line(transaction_id, **overrides).values()))


def test_malformed_values_become_null_without_dropping_rows(spark, tmp_path):
    header = ",".join(RAW_COLUMNS)
    lines = [
        make_csv_line(
            "quoted",
            customer_name='"Quill, Ada"',
            unit_price='"1,200.50"',
            city=" Eastwick ",
        ),
        make_csv_line(
            "units", quantity="4 pcs", discount="10%", cost="5d", revenue="1e2"
        ),
        make_csv_line("large", quantity="2147483648"),
        "",
        "   ",
        " \t",
        "short,2025-01-01",
        make_csv_line("surplus") + ",x,y",
        header,
    ]
    (tmp_path / "a.csv").write_text("\n".join([header, *lines]))
    (tmp_path / "b.csv").write_text(header)
    rows = {
        row.transaction_id: row.asDict()
        for row in read_sales_csv(spark, str(tmp_path)).collect()
    }
    assert rows.pop("quoted") == make_sales_line(
        "quoted", customer_name="Quill, Ada", unit_price=None, city=" Eastwick "
    )
    assert rows.pop("units") == make_sales_line(
        "units", quantity=None, discount=None, cost=None, revenue=100.0
    )
    assert rows.pop("large") == make_sales_line("large", quantity=None)
    assert rows.pop("surplus") == make_sales_line("surplus")
    assert list(rows.pop("short").values()) == ["short", "2025-01-01", *[None] * 19]
    assert list(rows.pop(" \t").values()) == [" \t", *[None] * 20]
    assert list(rows) == ["transaction_id"]
    assert load_exports(spark, str(tmp_path)).records == 1


@pytest.mark.parametrize(
    "read", [read_sales_csv, read_csv_cells, load_exports, read_published_sales]
)
def test_missing_source_raises_file_not_found(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError, match="Source not found"):
        read(spark, str(tmp_path / "absent"))


@pytest.mark.parametrize("name", ["_b.csv", "day 2/.b.CSV"])
def test_hidden_csv_raises_error_with_file_name(spark, tmp_path, name):
    for allowed_name in ("a.csv", "_SUCCESS", "_temporary/_part.csv"):
        write_csv(tmp_path / "in" / allowed_name, [make_sales_line("a")])
    assert read_sales_csv(spark, str(tmp_path / "in")).count() == 1
    hidden_path = write_csv(tmp_path / "in" / name, [make_sales_line("b")])
    store = Store(spark, str(tmp_path / "store"))
    for read in (
        read_sales_csv,
        read_csv_cells,
        lambda _, path: load_new_files(store, path),
    ):
        for source in (str(tmp_path / "in"), hidden_path):
            with pytest.raises(ValueError, match=f"{name} cannot be read"):
                read(spark, source)


def test_partition_values_are_hashed_only_when_too_long_for_directory_name(
    spark, tmp_path
):
    max_length = 255 - len("category=")
    within_limit = [
        "A" + "a" * 72,
        "B" + "b" * (max_length - 1),
        "/" * (max_length // 3),
    ]
    too_long = "C" + "/" * (max_length // 3)
    publish_sales(
        create_clean_sales_df(
            spark,
            *(
                make_sales_line(name, category=name)
                for name in [*within_limit, too_long]
            ),
        ),
        str(tmp_path),
    )
    rows = (
        spark.read.parquet(str(tmp_path))
        .select("category", "category_in_full")
        .collect()
    )
    assert dict(rows) == dict.fromkeys(within_limit) | {
        hashlib.sha384(too_long.encode()).hexdigest(): too_long
    }


def test_published_sales_round_trip_and_overwrite_all_partitions(
    spark, configure, tmp_path
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    output = tmp_path / "sales [1]"
    publish_sales(
        create_clean_sales_df(spark, make_sales_line("old", region="North")),
        str(output),
    )
    (output / "region=North" / "half-written.parquet").write_text(
        "left by a stopped run"
    )

    partition_values = ["007", "West\t", "a/b: 5%=c", "Øst  Side", "long " * 100]
    sales_df = create_clean_sales_df(
        spark,
        *(
            make_sales_line(str(i), region=value, category=value)
            for i, value in enumerate(partition_values)
        ),
    )
    assert publish_sales(sales_df, str(output)) == len(partition_values)
    assert_same_rows(
        read_published_sales(spark, str(output)).collect(), sales_df.collect()
    )
    assert (output / "region=007" / "category=007").is_dir() and not (
        output / "region=North"
    ).exists()
    for row in sales_df.collect():
        assert read_published_sales(
            spark, str(output), region=row.region
        ).collect() == [row]


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not an output")
    for publish in (publish_sales, export_sales):
        with pytest.raises(FileExistsError, match="notes.txt"):
            publish(create_clean_sales_df(spark, make_sales_line("a")), str(tmp_path))
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]


def test_export_writes_standard_json_and_preserves_nulls(spark, tmp_path):
    export_sales(create_clean_sales_df(spark, make_sales_line("old")), str(tmp_path))
    export_sales(
        create_clean_sales_df(
            spark, make_sales_line("a", product_name=None, discount=0.125, revenue=NAN)
        ),
        str(tmp_path),
    )
    (record,) = [
        json.loads(line)
        for file in tmp_path.glob("*.json")
        for line in file.read_text().splitlines()
    ]
    fields = ("order_date", "product_name", "quantity", "discount", "reported_revenue")
    assert [record[name] for name in fields] == ["2025-03-10", None, 2, 0.13, 0]


def test_ledger_amounts_are_exact(spark):
    entries = [
        make_ledger_entry(
            "tie", quantity="1", unit_price="0.10", discount="0.15", unit_cost="0.005"
        ),
        make_ledger_entry(
            "below the tie",
            quantity="1",
            unit_price="0.10",
            discount="0.15000000000000002",
            unit_cost="0",
        ),
        make_ledger_entry(
            "credit",
            quantity="-1",
            unit_price="0.10",
            discount="0.15",
            unit_cost="0.005",
        ),
        make_ledger_entry("no discount", discount=""),
        make_ledger_entry("no cost", unit_cost="n/a"),
        make_ledger_entry("vast", unit_price="1e15", discount="0", unit_cost="0"),
        make_ledger_entry(
            "large tie", unit_price="100000000000.01", discount="0.5", unit_cost="0.005"
        ),
        make_ledger_entry("large credit", unit_price="-1000000000.05", unit_cost="0"),
        make_ledger_entry(
            "thin margin",
            unit_price="1000000000000000000.01",
            discount="0",
            unit_cost="1e18",
        ),
        make_ledger_entry(
            "absurd", unit_price="1e30", discount="0", unit_cost="0", quantity="2"
        ),
    ]
    priced_df = ledger.price_ledger(create_df(spark, entries, RAW_LEDGER_SCHEMA))
    assert {row.order_id: (row.revenue, row.profit) for row in priced_df.collect()} == {
        "tie": (0.09, 0.09),
        "below the tie": (0.08, 0.08),
        "credit": (-0.09, -0.09),
        "no discount": (None, None),
        "no cost": (27, None),
        "vast": (3 * 10**15, 3 * 10**15),
        "large tie": (150000000000.02, 150000000000.01),
        "large credit": (-2700000000.14, -2700000000.14),
        "thin margin": (3e18, 0.03),
        "absurd": (2e30, 2e30),
    }


def test_published_ledger_supports_partition_pruning_by_region(spark, tmp_path):
    entries = [
        make_ledger_entry("a"),
        make_ledger_entry("b", region="south"),
        make_ledger_entry("c", region=""),
        make_ledger_entry(""),
        make_ledger_entry("d", order_date="open"),
    ]
    source = write_csv(tmp_path / "ledger.csv", entries, RAW_LEDGER_SCHEMA.names[::-1])
    output = str(tmp_path / "out")
    assert ledger.publish_ledger_csv(spark, source, output) == 3
    south_df = ledger.read_published_ledger(spark, output, region="South")
    assert [row.order_id for row in south_df.collect()] == ["a"]
    assert (
        "= South)"
        in get_physical_plan(south_df).partition("PartitionFilters")[2].splitlines()[0]
    )
    with pytest.raises(ValueError, match="must lie apart"):
        ledger.publish_ledger_csv(spark, source, str(tmp_path))
    assert Path(source).exists()


def test_type_inference_falls_back_to_string_on_one_malformed_value(spark, tmp_path):
    (tmp_path / "cells.csv").write_text(
        "n,x.y,d,padded,none\n1,.5,2024-02-29,1,\n-2,3,,2 ,\n"
    )
    types_df = ledger.infer_types(read_csv_cells(spark, str(tmp_path / "cells.csv")))
    assert [tuple(row) for row in types_df.collect()] == [
        ("n", "int", 2, 2, 2, 0),
        ("x.y", "double", 2, 1, 2, 0),
        ("d", "date", 1, 0, 0, 1),
        ("padded", "string", 2, 1, 1, 0),
        ("none", "string", 0, 0, 0, 0),
    ]


def test_scratch_tables_and_checkpoints_are_under_scratch_root(spark):
    def to_local_path(path: str) -> Path:
        return Path(path.removeprefix("file:"))

    assert materialize(spark.range(3)).count() == 3
    scratch_root = to_local_path(get_scratch_root(spark))
    checkpoint_dir = to_local_path(spark.sparkContext.getCheckpointDir())
    assert checkpoint_dir.is_relative_to(scratch_root) and any(checkpoint_dir.iterdir())
    assert to_local_path(new_scratch_path(spark, "any")).is_relative_to(scratch_root)


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = mock.Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=spark_context
    )
    assert get_scratch_root(configured_session) == "hdfs:///shared"
    spark_context.setCheckpointDir.assert_called_once_with("hdfs:///shared")
