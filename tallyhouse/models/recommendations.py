"""Product recommendations for each customer.

The model assumes that each customer makes a fixed share of their purchases in one favourite
sub-category (the `shelf` column), while the rest follow overall popularity. Bayes' rule gives the
most likely favourite and its posterior probability, and its products are boosted accordingly.

Customers are never cross-joined with the catalogue. Products are ranked by popularity within their
sub-category and overall. Each of those two rankings only needs to be searched to a depth of the
customer's purchases from it plus the list length. Rankings are split into pages, so most customers
join to two rows, and a customer who has bought nearly everything is distributed over many tasks.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Row

from tallyhouse.operators.grouping import aggregate
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ranking import top_n
from tallyhouse.operators.running import with_running_totals
from tallyhouse.sources.scratch import materialize

NUM_RECOMMENDATIONS = 10
# Ratio of purchases driven by loyalty to the favourite sub-category to all other purchases.
LOYALTY_ODDS = 0.5

# A 64-bit mask records which products on a page a customer has purchased.
_PAGE_SIZE = 64
# Sub-categories are keyed by a hash of their names, forced to be odd to reserve 0 for the overall ranking.
_SUBCATEGORY_KEY = "xxhash64(category, sub_category) | 1"
_OVERALL_KEY = "0L"


def split_purchases(sales: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split customer-product pairs into those bought before `cutoff`, counted in `lines`, and the later holdout."""
    before_cutoff = f"order_date < DATE'{cutoff}'"
    pairs = aggregate(
        sales,
        ["customer_id", "product_id"],
        lines=f"count_if({before_cutoff})",
        shelf=f"max(if({before_cutoff}, {_SUBCATEGORY_KEY}, NULL))",
    )
    pairs = materialize(pairs)
    return pairs.filter("lines > 0"), pairs.filter("lines = 0")


def recommend_products(
    purchases: DataFrame, length: int = NUM_RECOMMENDATIONS
) -> DataFrame:
    """Return each customer's top unpurchased products under the `model` and the best-seller `baseline`, best first.

    Customers who have purchased every product are omitted.
    """
    rankings = _rank_by_popularity(purchases)
    ranked = lookup_join(
        purchases.drop("shelf"), rankings.drop("buyers", "lines"), ["product_id"]
    )
    keys = ["customer_id", "shelf", "page"]
    purchase_masks = materialize(
        aggregate(ranked, keys, owned="bit_or(shiftleft(1L, slot))", lines="sum(lines)")
    )

    sources = _favourite_subcategories(purchase_masks, rankings).selectExpr(
        "customer_id",
        f"stack(2, shelf, boost, taken, {_OVERALL_KEY}, 1D, all_taken) AS (shelf, boost, taken)",
    )
    lookups = sources.selectExpr(
        "*", f"explode(sequence(0, (taken + {length} - 1) DIV {_PAGE_SIZE})) AS page"
    )
    pages = aggregate(
        rankings,
        keys[1:],
        products="sort_array(collect_list(struct(slot, buyers, product_id)))",
    )
    joined = lookup_join(
        lookups.join(purchase_masks, keys, "left").fillna({"owned": 0}),
        materialize(pages),
        keys[1:],
    )
    top_products = f"slice(products, 1, {length} + bit_count(owned))"
    unpurchased = f"slice(filter({top_products}, product -> getbit(owned, product.slot) = 0), 1, {length})"
    candidates = joined.filter("bit_count(owned) < size(products)").selectExpr(
        *keys,
        f"transform({unpurchased}, product -> struct(-product.buyers * boost, product.product_id)) AS offers",
    )
    # Every remaining page has at least one candidate, so the first `length` pages of each ranking are enough.
    first_pages = top_n(candidates, ["page"], length, by=keys[:2])

    def top_ids(candidates_expr: str) -> str:
        return f"slice(array_distinct(sort_array(flatten(collect_list({candidates_expr}))).product_id), 1, {length})"

    return aggregate(
        first_pages,
        ["customer_id"],
        model=top_ids("offers"),
        baseline=top_ids(f"if(shelf = {_OVERALL_KEY}, offers, NULL)"),
    )


def explode_recommendations(recommendations: DataFrame) -> DataFrame:
    """Explode the model's recommendations into one row per customer and `rank`."""
    exploded = recommendations.selectExpr(
        "customer_id", "posexplode(model) AS (index, product_id)"
    )
    return exploded.selectExpr("customer_id", "index + 1 AS rank", "product_id")


def hit_rates(recommendations: DataFrame, holdout: DataFrame) -> Row:
    """Compute model and baseline hit rates over the `customers` with both recommendations and holdout purchases."""
    methods = ("model", "baseline")
    joined = lookup_join(holdout, recommendations, ["customer_id"])
    hits = {
        method: f"bool_or(array_contains({method}, product_id))" for method in methods
    }
    rates = {method: f"avg(int({method}))" for method in methods}
    return aggregate(
        aggregate(joined, ["customer_id"], **hits), [], customers="count(*)", **rates
    ).first()


def _rank_by_popularity(purchases: DataFrame) -> DataFrame:
    """Rank products by buyer count, as `page` and `slot`, within their most common sub-category and overall."""
    counts = aggregate(
        purchases, ["product_id", "shelf"], buyers="count(*)", lines="sum(lines)"
    )
    products = aggregate(
        counts,
        ["product_id"],
        usual="max(struct(buyers, shelf)).shelf",
        buyers="sum(buyers)",
        lines="sum(lines)",
    )
    exploded = products.selectExpr(
        "product_id",
        "buyers",
        "lines",
        f"explode(array(usual, {_OVERALL_KEY})) AS shelf",
    )
    ranked = with_running_totals(
        materialize(exploded), ["-buyers", "product_id"], {"place": "1"}, by=["shelf"]
    )
    position_exprs = (
        f"(place - 1) DIV {_PAGE_SIZE} AS page",
        f"int((place - 1) % {_PAGE_SIZE}) AS slot",
    )
    return materialize(ranked.selectExpr(*exploded.columns, *position_exprs))


def _favourite_subcategories(
    purchase_masks: DataFrame, rankings: DataFrame
) -> DataFrame:
    """Return each customer's most likely favourite sub-category (`shelf`) and the score `boost` for its products."""
    subcategory_rankings = rankings.filter(f"shelf <> {_OVERALL_KEY}")
    (total_lines,) = subcategory_rankings.selectExpr("coalesce(sum(lines), 1)").first()
    shares = aggregate(
        subcategory_rankings, ["shelf"], share=f"sum(lines) / {total_lines}"
    )
    purchase_counts = aggregate(
        lookup_join(purchase_masks, materialize(shares), ["shelf"]),
        ["customer_id", "shelf", "share"],
        lines="sum(lines)",
        taken="sum(bit_count(owned))",
    )
    lift = f"{LOYALTY_ODDS} / share"
    # Cap the log evidence to avoid overflowing a double; at the cap the posterior is effectively 1.
    odds = "exp(least(evidence, 600))"
    customers = aggregate(
        purchase_counts.selectExpr(
            "*", f"ln(share) + lines * log1p({lift}) AS evidence"
        ),
        ["customer_id"],
        best="max(struct(evidence, shelf, share, taken))",
        all_odds=f"1 + sum({odds} - share)",
        all_taken="sum(taken)",
    )
    return customers.select("*", "best.*").selectExpr(
        "*", f"round(1 + {lift} * {odds} / all_odds, 4) AS boost"
    )
