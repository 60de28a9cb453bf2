"""Tests comparing distributed operators with brute-force references on synthetic data with hot keys."""

import random
import re
from collections import Counter
from decimal import Decimal
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lead, row_number, spark_partition_id

from tallyhouse.operators.clipping import sigma_clip
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.distinct import distinct_counts
from tallyhouse.operators.grouping import cube_groupings
from tallyhouse.operators.joins import lookup_join, salted_join
from tallyhouse.operators.pairs import frequent_pairs
from tallyhouse.operators.ranking import flag_min_row_per_key
from tallyhouse.operators.repeats import split_duplicates
from tallyhouse.operators.running import with_running_totals
from tallyhouse.operators.sampling import stratified_sample
from tallyhouse.session import BROADCAST_BYTES_KEY
from tests.made_up import table
from tests.support import (
    PYTHON_OPERATOR_PATTERN,
    assert_same_rows,
    executed_plans,
    get_physical_plan,
)


def largest_partition_fraction(df) -> float:
    partition_sizes = Counter(
        row.task for row in df.select(spark_partition_id().alias("task"), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_regular_join(
    spark, as_on_a_cluster, how
):
    skewed_df = spark.range(2000).selectExpr(
        "id", "if(id < 1500, 0, nullif(id % 7, 6)) AS key"
    )
    lookup_df = table(
        spark, [(0, "hot"), (1, "one"), (1, "one more"), (9, "unused")], "key", "name"
    )
    joined_df = salted_join(skewed_df, lookup_df, ["key"], how)
    assert_same_rows(
        joined_df.collect(), skewed_df.join(lookup_df, "key", how).collect()
    )
    assert largest_partition_fraction(joined_df) < 0.35


def test_lookup_join_broadcasts_only_tables_below_size_threshold(
    spark, as_on_a_cluster, configure
):
    configure(BROADCAST_BYTES_KEY, "10000")
    small_lookup_plan, large_lookup_plan = (
        get_physical_plan(lookup_join(spark.range(5), spark.range(size), ["id"]))
        for size in (10, 100_000)
    )
    assert (
        "BroadcastHashJoin" in small_lookup_plan
        and "SortMergeJoin" not in small_lookup_plan
    )
    # A salted join broadcasts only its bounded list of hot keys.
    assert "SortMergeJoin" in large_lookup_plan
    assert set(
        re.findall(r"BroadcastHashJoin\nLeft keys \[1\]: \[(\w+)", large_lookup_plan)
    ) == {"_hash"}


@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_totals_match_builtin_window_functions(
    spark, as_on_a_cluster, configure, by
):
    configure("spark.sql.shuffle.partitions", "9")
    df = spark.range(300).selectExpr(
        "id", "if(id % 3 > 0, 20, id % 41) AS key", "hash(id) % 10 AS amount"
    )
    window = Window.partitionBy(*by).orderBy(desc("amount"), "id")
    expected_df = df.select(
        "*",
        row_number().over(window),
        F.sum("amount").over(window),
        lead("id").over(window),
    )
    actual_df = with_running_totals(
        df, ["-amount", "id"], {"rank": "1", "total": "amount"}, by, {"next": "id"}
    )
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_split_duplicates_separates_unique_and_duplicate_keys(spark):
    df = table(spark, [("a",), ("b",), ("b",), (None,), (None,), ("c",)], "key")
    unique_df, duplicates_df = split_duplicates(df, "key")
    assert sorted(key for (key,) in unique_df.collect()) == ["a", "c"]
    assert Counter(key for (key,) in duplicates_df.collect()) == {"b": 2, None: 2}


def test_flags_one_min_row_per_key_without_partition_skew(spark, as_on_a_cluster):
    skewed_df = spark.range(0, 4000, 1, 40).selectExpr(
        "if(id % 4 > 0, NULL, id % 12) AS key", "id % 50 AS value"
    )
    flagged_df = flag_min_row_per_key(skewed_df, "key", "wins")
    assert flagged_df.count() == 4000 and largest_partition_fraction(flagged_df) < 0.5
    assert_same_rows(
        flagged_df.filter("wins").drop("wins").collect(),
        skewed_df.groupBy("key").min("value").collect(),
    )


@pytest.mark.parametrize("how_many", [1, 5, 16])
def test_distinct_counts_are_exact_for_any_number_of_grouping_sets(
    spark, as_on_a_cluster, how_many
):
    rng = random.Random(5)
    groupings = cube_groupings("abcd")[-how_many:]
    rows = [
        (
            rng.choice(["hot", str(rng.randrange(60))]),
            *rng.choices(["x", "y", None], k=4),
        )
        for _ in range(900)
    ]
    members = {
        (
            item,
            index,
            *(
                value if name in grouping else None
                for name, value in zip("abcd", values)
            ),
        )
        for item, *values in rows
        for index, grouping in enumerate(groupings)
    }
    actual_df = distinct_counts(table(spark, rows, "item", *"abcd"), "item", groupings)
    counts = {
        row[:-1]: row[-1]
        for row in actual_df.select("grouping", *"abcd", "count").collect()
    }
    assert counts == Counter(member[1:] for member in members)


def test_connected_components_handles_long_chains_hubs_and_cycles(
    spark, as_on_a_cluster
):
    rng = random.Random(2)
    nodes = [
        f"{rng.choice('aZé')}{number}" for number in rng.sample(range(10_000), 700)
    ]
    chain = nodes[:400]
    hub = nodes[400:690]
    cycle = nodes[690:]
    edges = [
        *zip(chain, chain[1:]),
        *((hub[0], neighbor) for neighbor in hub),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    actual_df = connected_components(table(spark, edges + edges[:50], "a", "b"))
    expected = [
        (node, min(component))
        for component in (chain, hub, cycle)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(actual_df.collect(), expected)


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_pair_counts_are_exact_for_any_basket_size(spark, min_baskets):
    rng = random.Random(3)
    baskets = [
        rng.sample(range(40), size)
        for size in [40, 38, 25, 25, 12, 9, 6, *rng.choices(range(1, 5), k=60)]
    ]
    basket_items_df = table(
        spark,
        [(i, item) for i, items in enumerate(baskets) for item in items],
        "basket",
        "item",
    )
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    item_counts = Counter(item for items in baskets for item in items)
    expected = [
        (
            a,
            b,
            count,
            item_counts[a],
            item_counts[b],
            count * len(baskets) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    ]
    actual_df = frequent_pairs(
        basket_items_df.union(basket_items_df.filter("item < 9")),
        min_baskets,
        block_size=4,
    )
    assert_same_rows(actual_df.collect(), expected)


def test_large_basket_is_counted_without_enumerating_its_pairs(spark):
    large_basket_df = spark.range(300_000).selectExpr("0L AS basket", "id AS item")
    small_baskets_df = table(
        spark, [(1, 5), (1, 6), (2, 5), (2, 6), (2, 7)], "basket", "item"
    )
    assert frequent_pairs(large_basket_df.union(small_baskets_df), 3).collect() == [
        (5, 6, 3, 3, 3, 1.0)
    ]


def test_infrequent_items_in_large_baskets_generate_no_pairs(spark):
    infrequent_df = spark.range(600_000).selectExpr("id % 3 AS basket", "id AS item")
    frequent_df = table(
        spark,
        [(basket, item) for basket in range(3) for item in (-1, -2)] + [(3, -1)],
        "basket",
        "item",
    )
    assert frequent_pairs(infrequent_df.union(frequent_df), 3).collect() == [
        (-2, -1, 3, 3, 4, 1.0)
    ]


def reference_sigma_clip(values: list[int]) -> tuple:
    remaining, iterations = values, 0
    while True:
        mean = Fraction(sum(remaining), len(remaining))
        variance = sum((value - mean) ** 2 for value in remaining) / len(remaining)
        inliers = [value for value in remaining if (value - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(remaining):
            return (
                len(values) - len(remaining),
                iterations,
                len(remaining),
                float(mean),
                min(remaining),
                max(remaining),
            )
        remaining, iterations = inliers, iterations + 1


def test_sigma_clip_is_exact_at_any_magnitude_without_python_udfs(spark):
    rng = random.Random(4)
    groups = {
        "single": [5],
        "equal": [7] * 50,
        "exactly three deviations": [100] * 9 + [200],
        "just beyond": [100] * 10 + [200],
        "vast": [10**16] * 30 + [10**16 - 1],
        "layered": [round(rng.gauss(10**6, 10**4)) for _ in range(500)]
        + [10**5, 10**7, 10**9, 10**11],
        "vast and exactly three deviations": [1] * 90 + [10**16] * 10,
        "vast and just within": [2] + [1] * 8 + [10**16],
    }
    for i in range(300):
        offset, step = rng.choice([0, 10**11, 9 * 10**15]), rng.choice([1, 7, 10**12])
        groups[str(i)] = [
            offset + step * int(rng.paretovariate(1.5) % 1000)
            for _ in range(rng.choice([10, 19, 40]))
        ]
    df = table(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key",
        "value",
    )
    expected = [(key, *reference_sigma_clip(values)) for key, values in groups.items()]
    with executed_plans(spark) as plans:
        assert_same_rows(sigma_clip(df).collect(), expected)
    assert not re.search(PYTHON_OPERATOR_PATTERN, "".join(plans))


def test_stratified_sample_has_exact_size_and_is_deterministic_per_seed(
    spark, as_on_a_cluster
):
    df = spark.range(20_105).selectExpr(
        "id", "if(id < 5, 'tiny', if(id < 104, 'small', 'large')) AS g"
    )

    def draw_sample(source_df, seed):
        return sorted(
            stratified_sample(
                source_df, "id", ["g"], Decimal("0.01"), 30, seed
            ).collect()
        )

    sample = draw_sample(df, 1)
    stratum_counts = Counter((row.g, row.weight) for row in sample)
    assert stratum_counts == {
        ("tiny", 1): 5,
        ("small", 3.3): 30,
        ("large", 20_001 / 201): 201,
    }
    assert sample == draw_sample(df.repartition(3), 1) != draw_sample(df, 2)
