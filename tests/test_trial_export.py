"""Tests for the synthetic export's format, value distributions, injected data quality issues and determinism."""

import math
from collections import Counter

import pytest

from tallyhouse.curation import trial_export
from tallyhouse.curation.sales import clean_exports, get_cleaned_sales
from tallyhouse.schemas import RAW_COLUMNS
from tallyhouse.sources.csv_files import read_sales_csv
from tests.made_up import make_sales_line, create_clean_sales_df
from tests.support import like_large_data

LINE_COUNT = 26_000


@pytest.fixture(scope="module")
def generated(spark, medium_dir):
    return trial_export.generate_lines(
        get_cleaned_sales(spark, medium_dir), LINE_COUNT, seed=3
    )


@pytest.fixture(scope="module")
def lines(generated):
    return generated.toPandas()


def assert_matches_distribution(values, weights: dict) -> None:
    counts = Counter(values)
    assert counts.keys() == weights.keys()
    for value, weight in weights.items():
        expected_count = len(values) * weight / sum(weights.values())
        assert abs(counts[value] - expected_count) < 5 * math.sqrt(expected_count)


def test_values_follow_expected_distributions(lines):
    assert sorted(lines.transaction_id) == [
        f"TXN-{i:07}" for i in range(1, LINE_COUNT + 1)
    ]
    assert (lines.order_date.min(), lines.order_date.max()) == (
        "2023-01-01",
        "2025-06-18",
    )
    assert_matches_distribution(
        lines.sales_channel,
        {"Online": 46, "Retail Store": 27, "Marketplace": 18, "Distributor": 9},
    )
    assert_matches_distribution(
        lines.order_status, {"Completed": 91, "Returned": 6, "Cancelled": 3}
    )
    consumer_lines, enterprise_lines = (
        lines[lines.customer_segment == segment]
        for segment in ("Consumer", "Enterprise")
    )
    assert_matches_distribution(consumer_lines.quantity, dict.fromkeys(range(1, 26), 1))
    assert_matches_distribution(
        consumer_lines.discount.dropna(),
        {0: 25, 0.03: 12, 0.05: 20, 0.08: 14, 0.1: 16, 0.15: 9, 0.2: 4},
    )
    assert (
        enterprise_lines.discount.min(),
        enterprise_lines.discount.max(),
        enterprise_lines.quantity.max(),
    ) == (0.03, 0.25, 150)


def test_injected_issue_counts_are_exact_and_rounded_up(lines):
    assert (
        lines[["customer_name", "city", "payment_method"]]
        .isna()
        .sum(axis=1)
        .value_counts()[1]
        == 25
    )
    assert (lines.discount.isna().sum(), lines.copies.sum() - LINE_COUNT) == (23, 26)
    assert (
        10 < (lines.category.str.islower() | lines.category.str.isupper()).sum() <= 38
    )


def test_export_round_trips_and_cleaning_retains_all_unique_lines(
    spark, generated, lines, tmp_path
):
    summary = trial_export.write_export(generated, str(tmp_path))
    assert summary[:2] == (
        LINE_COUNT + 26,
        pytest.approx((lines.revenue * lines.copies).sum()),
    )
    assert (
        read_sales_csv(spark, str(tmp_path))
        .exceptAll(generated.select(*RAW_COLUMNS))
        .count()
        == 26
    )
    counts = (
        clean_exports(spark, str(tmp_path))
        .selectExpr("count(*)", "count_if(NOT revenue_is_valid)")
        .first()
    )
    assert counts[0] == LINE_COUNT and 0 < counts[1] <= 23


def test_generation_is_deterministic_for_given_seed(spark):
    sales_df = create_clean_sales_df(
        spark,
        *(
            make_sales_line(str(i), customer_id=f"C-{i}", product_id=f"P-{i % 3}")
            for i in range(9)
        ),
    )
    seed_1_rows, seed_2_rows = (
        sorted(trial_export.generate_lines(sales_df, 50, seed).collect())
        for seed in (1, 2)
    )
    with like_large_data(spark):
        assert (
            seed_1_rows
            == sorted(
                trial_export.generate_lines(sales_df.repartition(3), 50, 1).collect()
            )
            != seed_2_rows
        )
    with pytest.raises(ValueError, match="no sales"):
        trial_export.generate_lines(sales_df.where("false"), 1)
