"""Validate results that cannot be expressed in SQL against brute-force pandas computations."""

import math
import re

import numpy as np
import pytest

from tallyhouse.analysis import customers
from tallyhouse.catalog import JOBS
from tallyhouse.operators.grouping import cube_groupings
from tallyhouse.plain_sql import load_statements
from tests.made_up import make_sales_line, create_clean_sales_df
from tests.support import (
    PYTHON_OPERATOR_PATTERN,
    assert_same_rows,
    cleaned_in_pandas,
    executed_plans,
    run_duckdb_sql,
)


def fraction_within_tolerance(
    estimates, exact_values, rel_tol: float, abs_tol: int
) -> float:
    return np.mean(
        [
            abs(estimate - exact) <= max(rel_tol * exact, abs_tol)
            for estimate, exact in zip(estimates, exact_values)
        ]
    )


@pytest.fixture(params=["large_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_customer_estimates_are_within_tolerance_at_every_cube_level(spark, data_dir):
    sales_pdf = cleaned_in_pandas(data_dir).assign(all=0)
    dimensions = ("year_month", "region", "category")
    expected = {
        tuple(
            dict(zip(grouping_set, key)).get(dimension) for dimension in dimensions
        ): (len(ids), ids.nunique())
        for grouping_set in cube_groupings(dimensions)
        for key, ids in sales_pdf.groupby([*grouping_set, "all"]).customer_id
    }
    actual = {
        row[:3]: row[3:]
        for row in JOBS["approx_customer_cube"](spark, data_dir).collect()
    }
    assert {cell: counts[0] for cell, counts in actual.items()} == {
        cell: counts[0] for cell, counts in expected.items()
    }
    estimates = [actual[cell][1] for cell in expected]
    exact_counts = [counts[1] for counts in expected.values()]
    assert fraction_within_tolerance(estimates, exact_counts, 0.05, 2) == 1


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_request_customer_estimates_are_within_tolerance_and_zero_only_if_unmatched(
    spark, request, as_on_a_cluster, folder
):
    data_dir = request.getfixturevalue(folder)
    sql = f"SELECT request_id, count(DISTINCT customer_id) FROM ({load_statements()['request_matches']}) GROUP BY ALL"
    expected = dict(zip(*run_duckdb_sql(sql, data_dir).to_pydict().values()))
    with executed_plans(spark) as plans:
        actual = JOBS["approx_request_customers"](spark, data_dir).collect()
    assert not re.search(PYTHON_OPERATOR_PATTERN, "".join(plans))
    assert len(actual) == len(run_duckdb_sql("FROM filter_requests", data_dir))
    assert {row.request_id for row in actual if row.customers} == set(expected)
    assert (
        fraction_within_tolerance(
            map(dict(actual).get, expected), expected.values(), 0.05, 2
        )
        == 1
    )


def test_quantile_rank_error_is_within_half_a_percentile(spark, data_dir):
    sales_by_category = dict(list(cleaned_in_pandas(data_dir).groupby("category")))
    actual = JOBS["approx_order_value_quantiles"](spark, data_dir).collect()
    assert len(actual) == 12 * len(sales_by_category)
    for row in actual:
        values = sales_by_category[row.category][row.measure]
        assert row.row_count == len(values)
        assert (values < row.estimate).sum() <= len(values) * (
            row.percentile + 0.5
        ) / 100 + 1
        assert (values <= row.estimate).sum() >= len(values) * (
            row.percentile - 0.5
        ) / 100 - 1


def test_reports_all_frequent_products_and_excludes_rare_ones(spark, data_dir):
    counts = cleaned_in_pandas(data_dir).product_id.value_counts()
    total = counts.sum()
    actual = JOBS["approx_frequent_products"](spark, data_dir).collect()
    reported_ids = {row.product_id for row in actual}
    assert (
        set(counts[counts >= 0.005 * total].index)
        <= reported_ids
        <= set(counts[counts >= 0.003 * total].index)
    )
    for row in actual:
        assert (
            row.total_rows == total
            and abs(row.estimated_rows - counts[row.product_id]) <= 0.001 * total
        )


def test_preview_sample_represents_every_stratum(spark, data_dir):
    revenue_by_stratum = dict(
        list(cleaned_in_pandas(data_dir).groupby(["region", "category"]).revenue)
    )
    actual = JOBS["sample_sales_preview"](spark, data_dir).collect()
    within_tolerance = []
    assert len(actual) == len(revenue_by_stratum)
    for row in actual:
        revenue = revenue_by_stratum[row.region, row.category]
        assert row.row_count == len(revenue)
        assert row.sampled_rows == min(
            len(revenue), max(30, math.ceil(len(revenue) / 100))
        )
        tolerance = 5 * len(revenue) * revenue.std(ddof=0) / math.sqrt(row.sampled_rows)
        if row.sampled_rows == row.row_count:
            assert row.estimated_revenue == pytest.approx(revenue.sum())
        else:
            within_tolerance.append(
                abs(row.estimated_revenue - revenue.sum()) <= tolerance
            )
    assert np.mean(within_tolerance) >= 0.95


def test_account_groups_match_brute_force_connected_components(spark, data_dir):
    sales_pdf = cleaned_in_pandas(data_dir)
    revenue = sales_pdf.groupby("customer_id").revenue.sum().to_dict()
    groups = {account: {account} for account in revenue}
    linkable_pdf = sales_pdf[
        (sales_pdf.customer_name != "Unknown Customer") & (sales_pdf.city != "Unknown")
    ]
    for accounts in linkable_pdf.groupby(
        [linkable_pdf.customer_name.str.lower(), "city"]
    ).customer_id.unique():
        merged = set().union(*(groups[account] for account in accounts))
        groups.update(dict.fromkeys(merged, merged))
    actual = JOBS["link_customer_accounts"](spark, data_dir).collect()
    expected = [
        (account, min(group), len(group), sum(map(revenue.get, group)))
        for account, group in groups.items()
    ]
    assert_same_rows(actual, expected)


def test_accounts_link_transitively_but_not_through_placeholders(spark):
    # Synthetic (customer_id, customer_name, city) records.
    identities = [
        ("c", "Al", "X"),
        ("b", "AL", "x"),
        ("b", "Bo", "Y"),
        ("a", "bo", "Y"),
        ("d", "Bó", "Y"),
        ("e", "Al", "Y"),
    ]
    identities += [
        ("d", None, "X"),
        ("e", None, "X"),
        ("d", "Cy", None),
        ("e", "Cy", None),
    ]
    lines = [
        make_sales_line(str(n), customer_id=customer_id, customer_name=name, city=city)
        for n, (customer_id, name, city) in enumerate(identities)
    ]
    groups_df = customers.group_linked_accounts(create_clean_sales_df(spark, *lines))
    assert dict(groups_df.select("customer_id", "group_id").collect()) == dict(
        zip("abcde", "aaade")
    )
