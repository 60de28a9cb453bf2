"""Test benchmark contamination detection for missed and spurious matches. All texts are synthetic."""

import math
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_benchmark_items,
    join_within_hamming_radius,
)
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    replace_words,
    count_id_text_pairs,
    documents_from_texts,
    random_text,
)
from tests.made_up import table
from tests.support import assert_same_rows, executed_plans


def bag(text: str) -> list[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:], words[2:]))


def brute_force_best_windows(texts: list[str], items: list[str]) -> list[tuple]:
    """Return the best window's weighted Jaccard similarity per document and item, if at least 0.5, without an index."""
    item_shingles = list(map(bag, items))
    item_frequency = Counter(
        shingle for shingles in item_shingles for shingle in set(shingles)
    )

    def total_weight(shingles: Counter) -> int:
        return sum(
            count * round(100 * math.log1p(len(items) / (item_frequency[shingle] or 1)))
            for shingle, count in shingles.items()
        )

    matches = []
    for doc_id, shingles in enumerate(map(bag, texts)):
        for item_id, item in enumerate(map(Counter, item_shingles)):
            start_shingles = {
                shingle
                for other in item_shingles
                if len(other) == item.total()
                for shingle in other
            }
            windows = [
                Counter(shingles[start : start + item.total()])
                for start, shingle in enumerate(shingles)
                if shingle in start_shingles
            ]
            max_similarity = max(
                (
                    total_weight(item & window) / total_weight(item | window)
                    for window in windows
                ),
                default=0,
            )
            matches += [(doc_id, item_id, max_similarity)] * (max_similarity >= 0.5)
    return matches


def create_benchmark_df(spark, items: list[str | None]):
    return documents_from_texts(spark, items).selectExpr("doc_id AS item_id", "text")


@pytest.fixture(scope="module")
def items() -> list[str]:
    prefix = "which of the following is true"
    return [
        random_text(1, 40),
        random_text(2, 14),
        f"{prefix} {random_text(3, 20)}",
        f"{prefix} {random_text(4, 20)}",
        f"{random_text(5, 6)} " * 4,
    ]


@pytest.fixture(scope="module")
def texts(items) -> list[str]:
    return [
        items[0],
        f"{random_text(10, 1010)} {items[0].upper().replace(' ', ', ')}! {random_text(11, 30)}",
        f"{random_text(12, 30)}\n{replace_words(items[0], 9, 30)}\n{replace_words(items[1], 13)} {random_text(13, 30)}",
        f"{random_text(14, 30)} {items[2]} {items[4]} {random_text(15, 3000)}",
        " ".join(items[0].split()[:33]),
        f"{random_text(16, 30)} {' '.join(items[0].split()[:20])} {random_text(17, 30)}",
        f"which of the following is true {random_text(18, 20)}",
        f"{random_text(5, 6)} {random_text(19, 40)}",
        " ".join(reversed(items[0].split())),
    ]


def test_detects_reformatted_and_lightly_edited_items(spark, texts, items):
    with executed_plans(spark) as plans:
        matches = {
            row[:2]: row
            for row in find_benchmark_items(
                documents_from_texts(spark, texts), create_benchmark_df(spark, items)
            ).collect()
        }
    assert set(matches) == {(0, 0), (1, 0), (2, 0), (2, 1), (3, 2), (3, 4), (4, 0)}
    assert (
        matches[1, 0][2:] == (1.0, 0, 1010)
        and 0 < matches[2, 0].distance <= MatchConfig().radius
    )
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(plans))


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(radius=63, blocks=16)])
def test_similarities_match_brute_force(spark, as_on_a_cluster, texts, items, matching):
    matches = find_benchmark_items(
        documents_from_texts(spark, texts), create_benchmark_df(spark, items), matching
    )
    assert_same_rows(
        [row[:3] for row in matches.collect()], brute_force_best_windows(texts, items)
    )


def test_detects_all_items_near_similarity_threshold(spark):
    items = [random_text(seed, 15) for seed in range(60)] + [
        random_text(seed, 30) for seed in range(60, 120)
    ]
    texts = [replace_words(item, 7, 16, 25) for item in items]
    expected = brute_force_best_windows(texts, items)
    assert len(expected) == len(items)
    matches = find_benchmark_items(
        documents_from_texts(spark, texts), create_benchmark_df(spark, items)
    )
    assert_same_rows([row[:3] for row in matches.collect()], expected)


@pytest.mark.parametrize("matching", [MatchConfig(), MatchConfig(radius=3, blocks=4)])
def test_hamming_join_returns_each_pair_within_radius_once(spark, matching):
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(20)]
    bit_flip_limit = max(18, matching.radius + 4)
    probes = [
        rng.choice(fingerprints)
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(bit_flip_limit)))
        for _ in range(2000)
    ]
    items = table(
        spark,
        [(n, 9, bits - 2**63) for n, bits in enumerate(fingerprints)],
        "item",
        "size",
        "fingerprint",
    )
    windows = table(
        spark,
        [(n, 9, bits - 2**63) for n, bits in enumerate(probes)],
        "window",
        "size",
        "fingerprint",
    )
    distances = [
        (w, i, (probe ^ bits).bit_count())
        for w, probe in enumerate(probes)
        for i, bits in enumerate(fingerprints)
    ]
    matches = join_within_hamming_radius(windows, items, matching).select(
        "window", "item", "distance"
    )
    assert sorted(matches.collect()) == [
        entry for entry in distances if entry[2] <= matching.radius
    ]


def test_detects_all_verbatim_items_in_corpus(spark, corpus_dir, corpus):
    benchmark = pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pylist()
    verbatim = {
        (doc["doc_id"], item["item_id"])
        for doc in corpus
        for item in benchmark
        if item["text"] in doc["text"]
    }
    matches = {
        row[:2]
        for row in queries.find_benchmark_contamination(spark, corpus_dir).collect()
    }
    assert verbatim and verbatim <= matches
    for doc_id, item_id in matches - verbatim:
        item_shingles = set(bag(benchmark[item_id]["text"]))
        assert (
            len(item_shingles & set(bag(corpus[doc_id]["text"])))
            >= len(item_shingles) / 2
        )


def test_drops_only_contaminated_edge_case_rows(spark, odd_docs):
    leaked = [random_text(5, 40), random_text(7, 40)]
    benchmark = create_benchmark_df(
        spark, [*leaked, leaked[0], None, "", "12345"]
    ).selectExpr("bigint(NULL) AS item_id", "text")
    result = drop_contaminated(odd_docs, benchmark)
    rows = result.collect()
    assert count_id_text_pairs(rows) == count_id_text_pairs(
        row for row in EDGE_CASE_ROWS if row["text"] not in leaked
    )
    assert_columns_preserved(result, odd_docs, rows)


def test_empty_input_returns_no_matches(spark, no_docs, items):
    assert (
        find_benchmark_items(no_docs, create_benchmark_df(spark, items)).collect() == []
    )
    assert (
        find_benchmark_items(
            documents_from_texts(spark, items), create_benchmark_df(spark, [])
        ).collect()
        == []
    )
