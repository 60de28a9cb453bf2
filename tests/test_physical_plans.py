"""Tests for physical plan properties that determine whether a job scales."""

import re

import pytest

from tallyhouse.analysis import products
from tallyhouse.curation.cleaning import CASE_NORMALIZED_COLUMNS, curate
from tallyhouse.curation.sales import (
    get_cleaned_sales,
    materialize_sales,
    publish_sales,
)
from tallyhouse.plans import views
from tallyhouse.plans.filters import SalesFilter
from tallyhouse.sources.tables import raw_transactions
from tests.support import executed_plans, like_large_data, get_physical_plan


@pytest.fixture(scope="module")
def sales(spark, medium_dir):
    return get_cleaned_sales(spark, medium_dir)


def steps(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}", plan, re.MULTILINE))


def test_single_scan_cleaning_shuffles_once_and_parses_once(spark, small_dir):
    plan = get_physical_plan(
        curate(raw_transactions(spark, small_dir), single_scan=True)
    )
    assert (steps(plan, "Scan"), steps(plan, "Exchange")) == (1, 1)
    assert "partial_min" in plan and "Python" not in plan
    assert plan.count("initcap(") == len(CASE_NORMALIZED_COLUMNS)


def test_parquet_cleaning_shuffles_only_rows_with_duplicate_ids(spark, small_dir):
    unique_plan, duplicates_plan = (
        get_physical_plan(curate(raw_transactions(spark, small_dir)))
        .partition("\n\n")[0]
        .split("LeftAnti")
    )
    assert " Exchange" not in unique_plan and duplicates_plan.count(" Exchange") == 1
    assert duplicates_plan.index(" Exchange") < duplicates_plan.index("LeftSemi")


def test_order_and_customer_counts_use_one_scan_without_expand(sales):
    plan = get_physical_plan(views.performance("region")(sales))
    assert (steps(plan, "Scan"), steps(plan, "Expand")) == (1, 0)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sales):
    def get_scanned_columns(df) -> set[str]:
        plan = get_physical_plan(
            views.monthly_profit(
                SalesFilter("2024-01-01", sales_channel=" retail STORE").apply(df)
            )
        )
        assert (
            "EqualTo(sales_channel,Retail Store)" in plan
            and "GreaterThanOrEqual(order_date,2024-01-01)" in plan
        )
        return set(
            re.findall(r"(\w+):", plan.partition("ReadSchema:")[2].splitlines()[0])
        )

    with like_large_data(spark):
        partitioned_df = materialize_sales(sales).read(spark)
    required_columns = {
        "order_date",
        "sales_channel",
        "profit",
        "profit_margin",
        "year",
        "month",
    }
    assert (get_scanned_columns(partitioned_df), get_scanned_columns(sales)) == (
        required_columns,
        required_columns | {"year_month"},
    )


def test_large_source_is_cleaned_without_extra_id_scan_and_partitioned_by_month(
    spark, small_dir, as_on_a_cluster
):
    with executed_plans(spark) as plans:
        materialized_df = materialize_sales(
            curate(raw_transactions(spark, small_dir))
        ).read(spark)
    assert sum("raw_transactions" in plan for plan in plans) == 1
    june_df = SalesFilter("2025-06-01", "2025-06-30").apply(materialized_df)
    assert (
        "= 2025-06"
        in get_physical_plan(june_df).partition("PartitionFilters")[2].splitlines()[0]
    )
    assert june_df.collect() and len(materialized_df.inputFiles()) > 20
    scan = june_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 1


def test_small_source_is_materialized_unpartitioned_and_matches_partitioned_output(
    spark, small_dir
):
    cleaned_df = curate(raw_transactions(spark, small_dir))
    unpartitioned_df = materialize_sales(cleaned_df).read(spark)
    with like_large_data(spark):
        partitioned_df = materialize_sales(cleaned_df).read(spark)
    assert not any("year_month=" in path for path in unpartitioned_df.inputFiles())
    assert all("year_month=" in path for path in partitioned_df.inputFiles())
    assert unpartitioned_df.schema == partitioned_df.schema
    # Compare rows as strings because reported revenue can be NaN, which does not equal itself.
    assert sorted(map(str, unpartitioned_df.collect())) == sorted(
        map(str, partitioned_df.collect())
    )


def test_filters_prune_partitions_of_published_sales(spark, sales, tmp_path):
    publish_sales(sales, str(tmp_path))
    filters = SalesFilter(region=" south", category="FURNITURE", sales_channel="online")
    filtered_df = filters.read_published(spark, str(tmp_path))
    partition_filters = (
        get_physical_plan(filtered_df).partition("PartitionFilters")[2].splitlines()[0]
    )
    assert "= South" in partition_filters and "= Furniture" in partition_filters
    assert filtered_df.count() == filters.apply(sales).count() > 0


def test_rankings_apply_top_n_limit_before_shuffle(sales):
    assert (
        steps(get_physical_plan(views.top_customers(sales)), "TakeOrderedAndProject")
        == 1
    )
    assert (
        steps(
            get_physical_plan(products.rank_products_by_market(sales)),
            "WindowGroupLimit",
        )
        == 2
    )
