"""Tests comparing the suffix tree with a dict-based reference implementation. All texts are synthetic."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import arrays, packets, queries
from tallyhouse.llm.contexts import find_frequent_contexts, store_blocks
from tallyhouse.llm.suffix_tree import (
    SuffixTreeModel,
    TreeSettings,
    score_documents,
    train_suffix_tree,
)
from tallyhouse.plain_sql import load_statements
from tests.llm.made_up import EDGE_CASE_ROWS, documents_from_texts, split_words
from tests.support import (
    assert_same_rows,
    capture_rows_written,
    capture_shuffle_bytes,
    run_duckdb_sql,
)

END_TOKEN = ""


class ReferenceSuffixTree:
    def __init__(self, texts: list[str | None], settings: TreeSettings):
        self.depth = settings.depth
        self.following = defaultdict(Counter)
        for history, token in (event for text in texts for event in self.events(text)):
            for start in range(self.depth + 1):
                self.following[history[start:]][token] += 1
        self.seen = Counter(
            {context: counts.total() for context, counts in self.following.items()}
        )
        min_count = settings.min_count
        selected_contexts = [
            c
            for c, count in self.seen.items()
            if c
            and count >= min_count
            and self.divergence(c) >= settings.min_divergence
        ]
        self.retained = {
            (),
            *(
                context[start:]
                for context in selected_contexts
                for start in range(len(context))
            ),
        }

    def events(self, text: str | None) -> list[tuple]:
        lowercased = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
        tokens = [*[END_TOKEN] * self.depth, *split_words(lowercased), END_TOKEN]
        return [
            (tuple(tokens[i - self.depth : i]), tokens[i])
            for i in range(self.depth, len(tokens))
        ]

    def divergence(self, context: tuple) -> float:
        """Return the context's mean gain in bits over its suffix, using leave-one-out estimates for both."""
        gain = 0.0
        for token, count in self.following[context].items():
            remaining = self.following[context] - Counter([token])
            suffix_prob = max(self.following[context[1:]][token] - 1, 1) / (
                self.seen[context[1:]] - 1
            )
            gain += count * math.log2(
                (max(remaining[token] - 1, 0) + len(remaining) * suffix_prob)
                / remaining.total()
                / suffix_prob
            )
        return gain / self.seen[context]

    def probability(self, context: tuple, token: str) -> float:
        counts = self.following[context]
        if not context:
            return (counts[token] + 1) / (self.seen[()] + len(counts) + 1)
        backoff_prob = self.probability(context[1:], token)
        if context not in self.retained:
            return backoff_prob
        return (max(counts[token] - 1, 0) + len(counts) * backoff_prob) / self.seen[
            context
        ]

    def figures(self, text: str | None) -> tuple:
        events = self.events(text)
        base_score = math.fsum(
            math.log10(self.probability((), token)) for _, token in events
        )
        score = math.fsum(math.log10(self.probability(*event)) for event in events)
        return (
            len(events),
            sum(token in self.following[()] for _, token in events),
            base_score,
            score,
        )


def generate_phrase_text(seed: int) -> str:
    """Generate text with one very frequent word, rare words, and phrases with long-range dependencies."""
    rng = random.Random(seed)
    phrases = [
        "the",
        "The",
        "the",
        "red fox jumps high",
        "old fox jumps rarely",
        "fox",
        "Émile",
        "émile",
    ]
    return " ".join(
        rng.choice([*phrases, f"w{rng.randrange(400)}"])
        for _ in range(rng.randrange(60))
    )


def count_contexts(model: SuffixTreeModel) -> int:
    return (
        len(model.tree.contexts.hashes)
        + model.branches.select("context").distinct().count()
    )


@pytest.mark.parametrize("head_share", [0.002, 0.3])
def test_scores_match_reference_model(spark, as_on_a_cluster, tmp_path, head_share):
    texts = [generate_phrase_text(seed) for seed in range(260)]
    settings = TreeSettings(head_share=head_share)
    model = train_suffix_tree(documents_from_texts(spark, texts[:200]), settings)
    reference = ReferenceSuffixTree(texts[:200], settings)
    assert ("red", "fox", "jumps") in reference.retained and (
        "the",
        "red",
        "fox",
        "jumps",
    ) not in reference.retained
    assert count_contexts(model) == len(reference.retained)
    for context in reference.retained:
        assert sum(
            reference.probability(context, token)
            for token in [*reference.following[()], "unknown"]
        ) == pytest.approx(1)
    expected = [(doc_id, *reference.figures(text)) for doc_id, text in enumerate(texts)]
    model.save(str(tmp_path))
    for scorer in (model, SuffixTreeModel.load(spark, str(tmp_path))):
        assert_same_rows(
            score_documents(documents_from_texts(spark, texts), scorer).collect(),
            expected,
        )


@pytest.mark.parametrize("broadcast_weights", [0, 100])
def test_non_broadcast_weights_produce_same_scores(
    spark, as_on_a_cluster, monkeypatch, broadcast_weights
):
    monkeypatch.setattr("tallyhouse.llm.weights.BROADCAST_WEIGHTS", broadcast_weights)
    texts = [
        text
        for seed in range(130)
        for text in (
            f"dear reader {generate_phrase_text(seed)}",
            generate_phrase_text(-seed),
            "",
            "bye",
        )
    ]
    settings = TreeSettings(head_share=0.02, min_count=3)
    model = train_suffix_tree(documents_from_texts(spark, texts[:400]), settings)
    reference = ReferenceSuffixTree(texts[:400], settings)
    texts += ["w7 unseen " * 900]
    expected = [(doc_id, *reference.figures(text)) for doc_id, text in enumerate(texts)]
    assert_same_rows(
        score_documents(documents_from_texts(spark, texts), model).collect(), expected
    )


def test_avoids_full_corpus_shuffle_and_cleans_up_token_files(spark, configure):
    configure("spark.tallyhouse.broadcastBytes", "1000000")
    rng = random.Random(1)
    docs = documents_from_texts(
        spark,
        [" ".join(f"w{rng.randrange(5000)}" for _ in range(500)) for _ in range(600)],
    )
    store_blocks_patch = mock.patch(
        "tallyhouse.llm.suffix_tree.store_blocks", wraps=store_blocks
    )
    with capture_shuffle_bytes(
        spark
    ) as shuffle_bytes, store_blocks_patch as store_blocks_spy:
        model = train_suffix_tree(docs, TreeSettings(head_share=0.01))
        assert len(score_documents(docs, model).collect()) == 600
    assert max(shuffle_bytes) < 8 * model.train_tokens
    assert [
        Path(call.args[1].removeprefix("file:")).exists()
        for call in store_blocks_spy.call_args_list
    ] == [False, False]
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )


def test_counts_and_weights_are_not_shuffled_or_written_as_individual_rows(spark):
    rng = random.Random(2)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(5000))] * 12
    with capture_rows_written(spark) as rows_written:
        model = train_suffix_tree(
            documents_from_texts(spark, texts), TreeSettings(head_share=0.01)
        )
        assert (
            len(score_documents(documents_from_texts(spark, texts), model).collect())
            == 12
        )
    assert sum(rows_written) < 5000 <= count_contexts(model)


def test_small_packet_and_batch_sizes_produce_same_model(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr("tallyhouse.llm.packets._RECORDS_PER_PACKET", 50)
    monkeypatch.setattr("tallyhouse.llm.packets._RECORDS_AT_ONCE", 120)
    monkeypatch.setattr("tallyhouse.llm.branches._HISTORIES_AT_ONCE", 100)
    monkeypatch.setattr("tallyhouse.llm.sieve._BITS_PER_SHARD", 256)
    monkeypatch.setattr("tallyhouse.llm.weights.BROADCAST_WEIGHTS", 20)
    texts = [generate_phrase_text(seed) for seed in range(200)]
    settings = TreeSettings(head_share=0.05, min_count=3)
    model = train_suffix_tree(documents_from_texts(spark, texts), settings)
    reference = ReferenceSuffixTree(texts, settings)
    totals = model.branches.groupBy("context", "seen").sum("count").collect()
    assert all(context_count == total for _, context_count, total in totals)
    counts = [*model.tree.contexts.counts, *(row.seen for row in totals)]
    assert sorted(counts) == sorted(
        reference.seen[context] for context in reference.retained
    )
    unigram_counts = [
        row["count"] for row in model.transitions.filter("state = 0").collect()
    ]
    assert sorted(unigram_counts) == sorted(reference.following[()].values())
    expected = [(doc_id, *reference.figures(text)) for doc_id, text in enumerate(texts)]
    assert_same_rows(
        score_documents(documents_from_texts(spark, texts), model).collect(), expected
    )


def test_retains_rare_context_regardless_of_corpus_size(spark):
    model = train_suffix_tree(
        documents_from_texts(spark, ["filler " * 30_000] * 100 + ["quick fox"] * 10)
    )
    (row,) = score_documents(
        documents_from_texts(spark, ["quick fox"]), model
    ).collect()
    assert row.score > -2 and row.base_score < -15


def test_outperforms_unigram_baseline_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = queries.language_model_scores(spark, data_dir).collect()
    held_out = [row for row in rows if zlib.crc32(str(row.doc_id).encode()) % 7 == 2]
    folds_sql = f"SELECT doc_id, doc_id IN {[row.doc_id for row in held_out]} AS held_out FROM documents"
    expected = run_duckdb_sql(
        f"WITH folds AS ({folds_sql}) FROM ({load_statements()['unigram_scores']})",
        data_dir,
    )
    assert_same_rows([row[:-1] for row in rows], zip(*expected.to_pydict().values()))
    assert np.mean([row.score > row.base_score for row in held_out]) > 0.8


def test_hot_token_fan_out_is_proportional_to_frequency(spark):
    contexts = find_frequent_contexts(
        documents_from_texts(
            spark, [" ".join(["hot"] * 100 + list(map(str, range(199))))]
        ),
        1,
        0.1,
        1,
    )
    assert contexts.fan_out(np.array([contexts.hashes[1], 12345]), 300).tolist() == [
        200,
        1,
    ]


def test_packed_records_are_routed_to_shards_and_summed_by_key(monkeypatch):
    monkeypatch.setattr(packets, "RECORDS_PER_SHARD", 30)
    monkeypatch.setattr(packets, "_RECORDS_AT_ONCE", 20)
    dtype = np.dtype([("key", "i8"), ("value", "i4")])
    keys = np.random.default_rng(1).integers(-20, 20, 900)
    packed = [
        row
        for batch in np.split(keys, 9)
        for row in packets.pack([batch, batch * 0 + 1], dtype, batch % 2).to_pylist()
    ]
    totals = packets.sum_records(
        [packet for packet in packed if packet["shard"] == 1], dtype, ["key"]
    )
    assert dict(zip(*totals.values())) == Counter(keys[keys % 2 == 1])


@pytest.mark.parametrize(
    "value", [0, 127, 128, -128, -129, 2**15, 2**31, -(2**31) - 1, 2**63 - 1, -(2**63)]
)
def test_packets_round_trip_integer_boundary_values(value):
    dtype = np.dtype([("value", "i8")])
    packed = packets.pack([np.array([1, value])], dtype, np.array([0, 0])).to_pylist()
    assert packets.unpack_all(packed, dtype)["value"].tolist() == [1, value]


def test_grouping_distinguishes_hashes_differing_by_one_bit():
    hashes = np.random.default_rng(3).choice(np.append(1 << np.arange(64), 0), 2000)
    order, sizes = arrays.group_by_hash(hashes)
    groups = np.split(hashes[order], np.cumsum(sizes)[:-1])
    assert all(len(set(group)) == 1 for group in groups)
    assert sorted((group[0], len(group)) for group in groups) == sorted(
        Counter(hashes).items()
    )


def test_word_hash_uses_all_bytes_and_ignores_adjacent_words():
    words = sorted(
        {
            "a" * prefix_len + char + "a" * suffix_len
            for prefix_len in range(20)
            for suffix_len in range(20)
            for char in "ab\0é"
        }
    )
    hashes = arrays.hash_words(pa.array(words)).tolist()
    assert len(set(hashes)) == len(words)
    assert (
        arrays.hash_words(pa.array(["other", *reversed(words)])[1:]).tolist()
        == hashes[::-1]
    )


def test_scores_all_edge_case_rows(odd_docs):
    reference = ReferenceSuffixTree(
        [row["text"] for row in EDGE_CASE_ROWS], TreeSettings()
    )
    expected = [
        (row["doc_id"], *reference.figures(row["text"])) for row in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        score_documents(odd_docs, train_suffix_tree(odd_docs)).collect(), expected
    )


def test_model_trained_on_empty_input_treats_all_tokens_as_unknown(spark, no_docs):
    model = train_suffix_tree(no_docs)
    assert score_documents(
        documents_from_texts(spark, ["two words"]), model
    ).collect() == [(0, 3, 0, 0.0, 0.0)]
    assert score_documents(no_docs, model).collect() == []
