"""Tests for model accuracy on holdout sales, absence of data leakage, and model persistence."""

from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, lit

from tallyhouse.analysis.customers import summarize_customer_activity
from tallyhouse.curation.sales import get_cleaned_sales
from tallyhouse.models import (
    classifier,
    clusters,
    forecast,
    queries,
    recommendations,
    repeat_purchase,
    returns,
)
from tests.made_up import make_sales_line, create_clean_sales_df, write_tables
from tests.support import cleaned_in_pandas


def area_under_roc(labels, scores) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_return_risk_is_accurate_and_saved_model_ignores_order_status(
    spark, large_dir, tmp_path
):
    scored_df = queries.return_risk_model(
        spark, large_dir, output=str(tmp_path / "model")
    )
    scored_pdf = scored_df.toPandas()
    sales_pdf = cleaned_in_pandas(large_dir)
    holdout_pdf = sales_pdf[sales_pdf.order_date >= date(2025, 7, 1)]
    assert (len(scored_pdf), scored_pdf.returned.sum()) == (
        len(holdout_pdf),
        (holdout_pdf.order_status == "Returned").sum(),
    )
    auc = area_under_roc(scored_pdf.returned, scored_pdf.return_probability)
    assert (
        auc >= 0.68
        and abs(scored_pdf.return_probability.mean() - scored_pdf.returned.mean())
        <= 0.02
    )
    assert classifier.evaluate(
        scored_df, "return_probability", "returned"
    ).area_under_roc == pytest.approx(auc)

    holdout_df = get_cleaned_sales(spark, large_dir).where("order_date >= '2025-07-01'")
    relabeled_df = holdout_df.withColumn("order_status", lit("Returned"))
    rescored_df = returns.score(
        PipelineModel.load(str(tmp_path / "model")), relabeled_df
    )
    assert sorted(rescored_df.drop("returned").collect()) == sorted(
        scored_df.drop("returned").collect()
    )


def test_return_risk_uses_default_probability_without_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, raw_transactions=[make_sales_line("a", order_date="2025-08-01")]
    )
    assert queries.return_risk_model(spark, data_dir).first().return_probability == 0.5


def test_repeat_purchase_model_uses_only_data_before_cutoff(spark, medium_dir):
    cutoff = date(2025, 10, 1)
    sales_pdf = cleaned_in_pandas(medium_dir)
    scored_pdf = (
        queries.repeat_purchase_model(spark, medium_dir)
        .toPandas()
        .set_index("customer_id")
    )
    past_orders = (
        sales_pdf[sales_pdf.order_date < cutoff]
        .groupby("customer_id")
        .transaction_id.nunique()
    )
    assert scored_pdf.past_orders.to_dict() == past_orders.to_dict()
    holdout_buyers = set(sales_pdf.customer_id[sales_pdf.order_date >= cutoff])
    assert set(scored_pdf.index[scored_pdf.ordered_again]) == holdout_buyers & set(
        past_orders.index
    )
    assert (
        area_under_roc(scored_pdf.ordered_again, scored_pdf.repeat_probability) >= 0.80
    )
    assert (
        abs(scored_pdf.repeat_probability.mean() - scored_pdf.ordered_again.mean())
        <= 0.08
    )

    train_df = (
        get_cleaned_sales(spark, medium_dir)
        .where(col("order_date") < cutoff)
        .repartition(3)
    )
    rescored_df = repeat_purchase.score(
        repeat_purchase.train(train_df, cutoff), train_df, cutoff
    )
    assert (
        dict(rescored_df.select("customer_id", "repeat_probability").collect())
        == scored_pdf.repeat_probability.to_dict()
    )


@pytest.mark.parametrize(
    ("folder", "allowed"),
    [("large_dir", 0.9), ("medium_dir", 1.15), ("odd_dir", np.inf)],
)
def test_forecast_error_is_bounded_relative_to_baseline_without_leakage(
    spark, request, folder, allowed
):
    data_dir = request.getfixturevalue(folder)
    cutoff = date(2025, 12, 4)
    sales_pdf = cleaned_in_pandas(data_dir)
    forecast_pdf = queries.revenue_forecast(spark, data_dir).toPandas()
    daily_revenue = sales_pdf.groupby(["category", "order_date"]).revenue.sum()
    trailing_revenue = (
        sales_pdf[sales_pdf.order_date.between(date(2025, 11, 6), date(2025, 12, 3))]
        .groupby("category")
        .revenue.sum()
    )
    assert (
        len(forecast_pdf)
        == 28 * sales_pdf[sales_pdf.order_date < cutoff].category.nunique()
    )
    for row in forecast_pdf.itertuples():
        assert row.actual_revenue == pytest.approx(
            daily_revenue.get((row.category, row.order_date), 0)
        )
        assert row.baseline_revenue == pytest.approx(
            trailing_revenue.get(row.category, 0) / 28
        )
        assert 0 <= row.forecast_revenue < np.inf
    errors = (
        forecast_pdf[["forecast_revenue", "baseline_revenue"]]
        .sub(forecast_pdf.actual_revenue, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_revenue <= allowed * errors.baseline_revenue

    train_only_forecast_df = forecast.forecast_revenue(
        get_cleaned_sales(spark, data_dir).where(col("order_date") < cutoff), cutoff
    )
    assert sorted(train_only_forecast_df.toPandas().forecast_revenue) == sorted(
        forecast_pdf.forecast_revenue
    )


@pytest.mark.parametrize("folder", ["small_dir", "large_dir"])
def test_clusters_are_compact_and_deterministic(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    model_path = str(tmp_path / "clusters.json")
    clustered_pdf = queries.customer_clusters(
        spark, data_dir, output=model_path
    ).toPandas()
    points = np.log1p(clustered_pdf[list(clusters.RFM_FEATURES)].to_numpy(float))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(clustered_pdf.cluster) == {0, 1, 2, 3}
    centroids = np.array(
        [points[clustered_pdf.cluster == cluster].mean(axis=0) for cluster in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == clustered_pdf.cluster).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(clustered_pdf)), clustered_pdf.cluster].sum()
        <= 0.42 * (points**2).sum()
    )
    repartitioned_df = summarize_customer_activity(
        get_cleaned_sales(spark, data_dir)
    ).repartition(3)
    assert clusters.ClusteringModel.load(spark, model_path) == clusters.train(
        repartitioned_df
    )


def test_identical_customers_share_a_cluster(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        raw_transactions=[make_sales_line(name, customer_id=name) for name in "abcde"],
    )
    assert [
        row.cluster for row in queries.customer_clusters(spark, data_dir).collect()
    ] == [0] * 5


@pytest.mark.parametrize(
    ("folder", "gain"), [("large_dir", 1.05), ("medium_dir", 0.9), ("odd_dir", 0)]
)
def test_recommendations_are_complete_exclude_past_purchases_and_meet_min_lift(
    spark, request, folder, gain
):
    data_dir = request.getfixturevalue(folder)
    sales_pdf = cleaned_in_pandas(data_dir)
    train_pdf, holdout_pdf = (
        sales_pdf[(sales_pdf.order_date < date(2025, 10, 1)) == is_train]
        for is_train in (True, False)
    )
    train_purchases, holdout_purchases = (
        pdf.groupby("customer_id").product_id.agg(set).to_dict()
        for pdf in (train_pdf, holdout_pdf)
    )
    buyer_counts = train_pdf.groupby("product_id").customer_id.nunique()
    best_sellers = list(buyer_counts.sort_values(ascending=False, kind="stable").index)
    recommended = {customer: [] for customer in train_purchases}
    for customer, rank, product in sorted(
        queries.product_recommendations(spark, data_dir).collect()
    ):
        recommended[customer].append(product)
        assert rank == len(recommended[customer])
    hits = baseline_hits = 0
    for customer, products in recommended.items():
        candidates = [
            product
            for product in best_sellers
            if product not in train_purchases[customer]
        ]
        assert len(set(products)) == min(10, len(candidates)) == len(products) and set(
            products
        ) <= set(candidates)
        hits += not holdout_purchases.get(customer, set()).isdisjoint(products)
        baseline_hits += not holdout_purchases.get(customer, set()).isdisjoint(
            candidates[:10]
        )
    assert hits >= gain * baseline_hits


def test_hit_rates_count_only_known_customers_who_bought_new_products(spark):
    def make_lines(day: str, *pairs: str) -> list[dict]:
        return [
            make_sales_line(
                day + pair, customer_id=pair[0], product_id=pair[1], order_date=day
            )
            for pair in pairs
        ]

    train_lines = make_lines("2025-01-31", "a1", "b1", "c1", "e2", "f2", "f3")
    holdout_lines = make_lines("2025-02-01", "a2", "b3", "c1", "d2")
    train_df, holdout_df = recommendations.split_purchases(
        create_clean_sales_df(spark, *train_lines, *holdout_lines), date(2025, 2, 1)
    )
    assert recommendations.hit_rates(
        recommendations.recommend_products(train_df, length=1), holdout_df
    ) == (2, 0.5, 0.5)


def test_recommends_remaining_products_when_customer_bought_most_of_catalog(
    spark, as_on_a_cluster
):
    products = [f"P-{i:04}" for i in range(1000)]
    unpurchased_indices = range(5, 1000, 80)
    purchases = {
        "all": products,
        "most": [
            product
            for i, product in enumerate(products)
            if i not in unpurchased_indices
        ],
        "few": products[:3],
    }
    lines = [
        make_sales_line(customer + product, customer_id=customer, product_id=product)
        for customer, purchased in purchases.items()
        for product in purchased
    ]
    train_df, _ = recommendations.split_purchases(
        create_clean_sales_df(spark, *lines), date(2026, 1, 1)
    )
    assert dict(
        recommendations.recommend_products(train_df)
        .select("customer_id", "model")
        .collect()
    ) == {
        "most": [products[i] for i in unpurchased_indices[:10]],
        "few": purchases["most"][3:13],
    }
