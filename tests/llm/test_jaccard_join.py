"""Test the Jaccard similarity join against a brute-force all-pairs comparison. All texts are synthetic."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import minhash, queries
from tallyhouse.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    replace_words,
    count_id_text_pairs,
    documents_from_texts,
    random_text,
    split_words,
)
from tests.support import assert_same_rows


def shingles(text: str) -> frozenset:
    words = split_words(text.lower())
    return frozenset(
        " ".join(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def brute_force_similar_pairs(texts: list[str]) -> dict[tuple[int, int], float]:
    shingle_sets = list(map(shingles, texts))
    intersection_sizes = {
        (a, b): len(shingle_sets[a] & shingle_sets[b])
        for a, b in combinations(range(len(texts)), 2)
        if 0.7 < len(shingle_sets[a]) / len(shingle_sets[b]) < 1.3
    }
    similarities = {
        (a, b): count / (len(shingle_sets[a]) + len(shingle_sets[b]) - count)
        for (a, b), count in intersection_sizes.items()
    }
    return {pair: jaccard for pair, jaccard in similarities.items() if jaccard >= 0.8}


def expected_clusters(texts: list[str]) -> list[tuple]:
    edges = brute_force_similar_pairs(texts)
    cluster_ids = list(range(len(texts)))
    while any(cluster_ids[a] != cluster_ids[b] for a, b in edges):
        for a, b in edges:
            cluster_ids[a] = cluster_ids[b] = min(cluster_ids[a], cluster_ids[b])
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (doc_id, cluster_ids[doc_id], degrees[doc_id], texts.index(text))
        for doc_id, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def crowd() -> list[str]:
    """Build a large near-duplicate cluster, a transitive chain, exact duplicates, and pairs at and just below the threshold."""
    rng = random.Random(1)
    cluster_base = random_text(1, 150)
    chain_base = random_text(2, 100)
    threshold_base = random_text(3, 104)
    texts = [
        replace_words(cluster_base, *rng.sample(range(150), rng.randint(1, 4)))
        for _ in range(60)
    ]
    texts += [
        replace_words(chain_base, *range(5, 5 + 10 * num_edits, 10))
        for num_edits in range(10)
    ]
    texts += [texts[0]] * 40 + [
        random_text(4, 30),
        random_text(4, 30).upper().replace(" ", "\n "),
        "two words",
        "Two  words",
        "two",
    ]
    texts += [
        threshold_base,
        " ".join(threshold_base.split()[:84]),
        " ".join(threshold_base.split()[21:]),
    ]
    return rng.sample(texts, len(texts))


def test_chooses_most_selective_banding_that_meets_target_recall():
    assert SimilarityConfig().banding == (31, 6)
    assert (
        minhash.Banding(30, 6).recall(0.8)
        < 0.9999
        <= minhash.Banding(31, 6).recall(0.8)
    )
    assert minhash.choose_banding(1.0, 0.99, 16) == (1, 16)
    with pytest.raises(ValueError, match="cannot reach"):
        minhash.choose_banding(0.1, 0.9999, 8)


def test_band_collision_rate_matches_theoretical_probability():
    texts = [
        text
        for seed in range(400)
        for text in (
            random_text(seed, 94),
            replace_words(random_text(seed, 94), 20, 60),
        )
    ]
    band_hashes = minhash.compute_band_hashes(
        minhash.shingle(pa.array(texts), 5), SimilarityConfig().banding
    )
    collisions = band_hashes[::2] == band_hashes[1::2]
    assert collisions.any(axis=1).all() and np.isclose(
        collisions.mean(), 0.8**6, atol=0.015
    )


def test_clusters_and_degrees_match_brute_force(spark, corpus_dir, corpus):
    assert sorted(
        queries.near_duplicate_classes(spark, corpus_dir).collect()
    ) == expected_clusters([row["text"] for row in corpus])


def test_tiling_hot_bucket_does_not_drop_or_duplicate_edges(spark, crowd):
    assert sorted(
        cluster_near_duplicates(
            documents_from_texts(spark, crowd), SimilarityConfig(block_texts=8)
        ).collect()
    ) == expected_clusters(crowd)


def test_deduplication_with_tile_pruning_finds_all_clusters(spark, crowd):
    retained_ids = (
        drop_near_duplicates(
            documents_from_texts(spark, crowd), SimilarityConfig(block_texts=2)
        )
        .select("doc_id")
        .collect()
    )
    assert sorted(retained_ids) == sorted(
        {(cluster_id,) for _, cluster_id, _, _ in expected_clusters(crowd)}
    )


def test_pairs_distinct_texts_with_exact_similarity(spark, as_on_a_cluster, crowd):
    representative_ids = set(map(crowd.index, crowd))
    expected = [
        (*pair, jaccard)
        for pair, jaccard in brute_force_similar_pairs(crowd).items()
        if representative_ids.issuperset(pair)
    ]
    assert 0.8 in [jaccard for _, _, jaccard in expected]
    assert_same_rows(
        find_similar_pairs(
            documents_from_texts(spark, crowd), SimilarityConfig(block_shingles=2000)
        ).collect(),
        expected,
    )


def test_deduplicates_edge_case_rows_to_one_per_cluster(odd_docs):
    result = drop_near_duplicates(odd_docs)
    rows = result.collect()
    assert count_id_text_pairs(rows) == Counter(
        {
            (row["doc_id"], row["text"])
            for row in EDGE_CASE_ROWS
            if split_words(row["text"]) or row["doc_id"] == 1
        }
    )
    assert_columns_preserved(result, odd_docs, rows)


def test_assigns_cluster_to_every_edge_case_row(odd_docs):
    assignments = Counter(
        row[:3] for row in cluster_near_duplicates(odd_docs).collect()
    )
    assert assignments.total() == len(EDGE_CASE_ROWS)
    assert {row: count for row, count in assignments.items() if row[2]} == {
        (1, 1, 3): 1,
        (2, 1, 3): 1,
        (3, 1, 3): 1,
        (None, 1, 3): 1,
        (7, 7, 1): 2,
    }


def test_empty_input_returns_no_rows(no_docs):
    assert cluster_near_duplicates(no_docs).collect() == []
