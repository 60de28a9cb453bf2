"""Test the cleaning rules against hand-computed results. All input rows, including corrupted ones, are synthetic."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from tallyhouse.curation import queries
from tallyhouse.curation.audits import get_rejected_lines, count_rule_violations
from tallyhouse.curation.cleaning import curate
from tallyhouse.curation.rules import STANDARD_RULES
from tallyhouse.curation.sales import get_cleaned_sales, load_sales
from tallyhouse.schemas import (
    CLEANED_SALES_SCHEMA,
    RAW_COLUMNS,
    RAW_SALES_SCHEMA,
    SchemaMismatchError,
)
from tallyhouse.sources.tables import raw_transactions
from tests.made_up import (
    INFINITY,
    NAN,
    create_df,
    make_sales_line,
    write_parquet,
    write_tables,
)
from tests.support import assert_same_rows

REJECTION_CASES = [
    ({}, None),
    ({"customer_id": "  "}, "required"),
    ({"order_date": "2025-02-30"}, "required"),
    ({"order_date": "2025-3-10"}, "required"),
    ({"order_date": "2025-03-10 "}, "required"),
    ({"order_date": "2025-03-10\n"}, "required"),
    ({"region": None, "quantity": 0}, "required"),
    ({"quantity": 0, "unit_price": 0.0}, "quantity"),
    ({"unit_price": 0.00004}, "unit_price"),
    ({"unit_price": 0.00005, "cost": 0.0}, None),
    ({"unit_price": NAN}, "unit_price"),
    ({"unit_price": 1.1e12}, "unit_price"),
    ({"discount": 0.75004, "cost": 1.0}, None),
    ({"discount": 0.75005}, "discount"),
    ({"discount": NAN}, "discount"),
    ({"discount": None}, None),
    ({"cost": INFINITY}, "cost"),
    ({"cost": -0.00004}, None),
    ({"customer_segment": "small-business"}, "segment"),
    ({"sales_channel": "Online\t"}, "channel"),
    ({"order_status": None}, "status"),
    ({"cost": 225.0}, None),
    ({"cost": 225.0001}, "cost_ratio"),
    ({"revenue": -1.0}, None),
]


def collect_by_transaction_id(df):
    return {row.transaction_id: row for row in df.collect()}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_rows_are_accepted_or_rejected_with_first_failed_rule(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    raw_df = create_df(
        spark,
        [
            make_sales_line(str(index), **overrides)
            for index, (overrides, _) in enumerate(REJECTION_CASES)
        ],
    )
    rejected_df = get_rejected_lines(raw_df)
    reasons_by_id = dict.fromkeys(collect_by_transaction_id(curate(raw_df))) | {
        key: row.reason for key, row in collect_by_transaction_id(rejected_df).items()
    }
    assert reasons_by_id == {
        str(index): reason for index, (_, reason) in enumerate(REJECTION_CASES)
    }
    assert rejected_df.columns == [*RAW_COLUMNS, "reason"]
    assert count_rule_violations(raw_df).collect()[-1].rows_left == sum(
        reason is None for _, reason in REJECTION_CASES
    )


def test_normalizes_text_and_fills_defaults(spark):
    dirty_fields = {
        "customer_name": " ",
        "category": " tOYS  & games",
        "region": "éAST\t",
        "state": "",
        "city": None,
    }
    raw_df = create_df(
        spark,
        [
            make_sales_line(
                " a ", **dirty_fields, product_name=" lamp XL ", payment_method=" uPi"
            )
        ],
    )
    row = curate(raw_df).first()
    assert [row[name] for name in dirty_fields] == [
        "Unknown Customer",
        "Toys  & Games",
        "Éast\t",
        None,
        "Unknown",
    ]
    assert (row.transaction_id, row.product_name, row.payment_method) == (
        "a",
        "lamp XL",
        "UPI",
    )
    assert (row.order_date, row.year, row.month, row.year_month) == (
        date(2025, 3, 10),
        2025,
        3,
        "2025-03",
    )


def test_monetary_amounts_are_exact_and_round_half_away_from_zero(spark):
    lines = [
        make_sales_line("half", quantity=1, unit_price=2.675, discount=0.0, cost=1.005),
        make_sales_line(
            "loss", quantity=1, unit_price=200.0, discount=0.0, cost=200.01
        ),
        make_sales_line("free", quantity=1, unit_price=0.01, discount=0.75, cost=0.0),
        make_sales_line(
            "vast", quantity=2**31 - 1, unit_price=1e12, discount=0.5, cost=1e12
        ),
    ]
    sales_df = curate(create_df(spark, lines))
    actual = {
        key: [
            row[name]
            for name in (
                "revenue",
                "cost",
                "profit",
                "discount_amount",
                "profit_margin",
            )
        ]
        for key, row in collect_by_transaction_id(sales_df).items()
    }
    assert actual["half"] == [2.68, 1.01, 1.67, 0.00, 62.31]
    assert actual["loss"] == [200.00, 200.01, -0.01, 0.00, -0.01]
    assert actual["free"] == [0.00, 0.00, 0.00, 0.01, 0.00]
    assert actual["vast"][0] == float((2**31 - 1) * 10**12 // 2)
    assert sales_df.schema.toNullable() == CLEANED_SALES_SCHEMA


def test_invalid_reported_revenue_is_flagged_not_rejected(spark):
    reported = [180.02, 179.98, 180.0201, None, NAN, 2e12]
    rows = collect_by_transaction_id(
        curate(
            create_df(
                spark,
                [
                    make_sales_line(str(n), revenue=revenue)
                    for n, revenue in enumerate(reported)
                ],
            )
        )
    )
    assert [rows[str(n)].revenue_is_valid for n in range(6)] == [
        True,
        True,
        False,
        None,
        False,
        False,
    ]


@pytest.mark.parametrize("single_scan", [False, True])
def test_deduplication_selects_first_row_in_sort_order_even_if_invalid(
    spark, single_scan
):
    lines = [
        make_sales_line("a", quantity=3),
        make_sales_line("a"),
        make_sales_line("a"),
        make_sales_line("b"),
        make_sales_line("b", order_date=None),
    ]
    for ordered_lines in (lines, lines[::-1]):
        sales_df = curate(create_df(spark, ordered_lines), single_scan=single_scan)
        assert sales_df.select("transaction_id", "quantity").collect() == [("a", 2)]


@pytest.mark.parametrize("single_scan", [False, True])
def test_ids_differing_only_in_padding_are_retained_and_flagged(spark, single_scan):
    rows = curate(
        create_df(
            spark,
            [
                make_sales_line("a"),
                make_sales_line("a "),
                make_sales_line(" b"),
                make_sales_line("c"),
            ],
        ),
        single_scan=single_scan,
    ).collect()
    flags = sorted((row.transaction_id, row.id_may_repeat) for row in rows)
    assert flags == [("a", True), ("a", True), ("b", True), ("c", False)]


def test_deduplication_strategies_produce_same_rows(spark, odd_dir):
    raw_df = raw_transactions(spark, odd_dir)
    assert_same_rows(
        curate(raw_df).collect(), curate(raw_df, single_scan=True).collect()
    )


def test_dry_run_rejection_counts_match_quality_report(spark, odd_dir):
    reason_counts = dict(
        queries.validate_sales(spark, odd_dir).groupBy("reason").count().collect()
    )
    report_rows = queries.quality_report(spark, odd_dir).collect()
    assert reason_counts == {None: report_rows[-1].rows_left} | {
        row.rule: row.rejected_rows for row in report_rows
    }


def test_rules_are_configurable(spark):
    raw_df = create_df(
        spark,
        [
            make_sales_line("a", customer_segment="government", discount=0.0),
            make_sales_line("b"),
        ],
    )
    rules = replace(
        STANDARD_RULES,
        segments=("Government", "Consumer"),
        max_discount=Decimal("0.05"),
    )
    assert list(collect_by_transaction_id(curate(raw_df, rules))) == ["a"]


def test_schema_mismatch_error_lists_all_differences(spark):
    raw_df = (
        create_df(spark, [make_sales_line("a")])
        .drop("city")
        .withColumnRenamed("profit", "x")
        .withColumnRenamed("state", "profit")
    )
    expected_message = (
        "city should be string but is missing; profit should be double but is string"
    )
    with pytest.raises(SchemaMismatchError, match=expected_message):
        curate(raw_df)


def test_cleaned_table_is_reused_until_source_file_changes(spark, tmp_path):
    data_dir = write_tables(tmp_path, raw_transactions=[make_sales_line("a")])
    cached_table = load_sales(spark, data_dir)
    assert set(get_cleaned_sales(spark, data_dir).inputFiles()) == set(
        cached_table.read(spark).inputFiles()
    )
    write_tables(tmp_path, raw_transactions=[make_sales_line("b")])
    assert list(collect_by_transaction_id(get_cleaned_sales(spark, data_dir))) == ["b"]


def test_cleaned_table_refreshes_when_source_files_are_added(spark, tmp_path):
    for count, name in enumerate("ab", start=1):
        write_parquet(
            tmp_path / "raw_transactions.parquet" / f"{name}.parquet",
            [make_sales_line(name)],
            RAW_SALES_SCHEMA,
        )
        assert (
            get_cleaned_sales(spark, str(tmp_path)).count()
            == load_sales(spark, str(tmp_path)).records
            == count
        )


def test_missing_or_unreadable_source_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="raw_transactions"):
        get_cleaned_sales(spark, str(tmp_path))
    (tmp_path / "raw_transactions.parquet").write_text(
        "made-up text in place of Parquet"
    )
    with pytest.raises(Exception, match="raw_transactions"):
        get_cleaned_sales(spark, str(tmp_path))
