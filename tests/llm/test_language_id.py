"""Test the word tagger against brute-force enumeration and held-out documents. Mixed-language texts are synthetic."""

from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.crf import forward_backward, label_probabilities
from tallyhouse.llm.language_id import identify_languages, train_language_tagger
from tallyhouse.llm.word_tagger import TrainingConfig
from tallyhouse.sources.tables import read_table
from tests.llm.made_up import EDGE_CASE_ROWS, documents_from_texts, split_words


def test_forward_backward_matches_brute_force_marginals():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 5, 1, 5, 2])
    emissions = 2 * rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(3, 3))
    label_marginals = np.zeros_like(emissions)
    transition_counts = np.zeros_like(transitions)
    for positions in np.split(np.arange(len(emissions)), np.cumsum(lengths)[:-1]):
        paths = [list(path) for path in product(range(3), repeat=len(positions))]
        weights = np.exp(
            [
                emissions[positions, path].sum()
                + sum(transitions[label_pair] for label_pair in pairwise(path))
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            label_marginals[positions, path] += probability
            for label_pair in pairwise(path):
                transition_counts[label_pair] += probability
    posterior = forward_backward(emissions, lengths, transitions)
    assert np.allclose(posterior.labels, label_marginals) and np.allclose(
        posterior.transitions, transition_counts
    )


@pytest.mark.parametrize("piece", [1, 3, 4])
def test_chunking_sequences_preserves_label_probabilities(piece):
    rng = np.random.default_rng(2)
    lengths = np.array([12, 0, 3, 4, 1, 29])
    emissions = rng.normal(size=(lengths.sum(), 3))
    transitions = 3 * rng.normal(size=(3, 3))
    expected = forward_backward(emissions, lengths, transitions).labels
    assert np.allclose(
        label_probabilities(emissions, lengths, transitions, piece), expected
    )


def test_long_sequence_with_extreme_scores_does_not_underflow():
    emissions = np.tile([[900.0, 0.0], [0.0, 900.0]], (500_000, 1))
    assert np.allclose(
        label_probabilities(emissions, np.array([1_000_000]), 5 * np.eye(2)),
        emissions / 900,
    )


def test_predicts_language_of_held_out_documents(spark, corpus_dir, corpus):
    rows = queries.document_languages(spark, corpus_dir).collect()
    is_correct = [
        row.lang_pred == corpus[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert len(rows) == len(corpus) and len(is_correct) == pytest.approx(
        len(corpus) / 5, rel=0.2
    )
    assert np.mean(is_correct) >= 0.98 and all(0 <= row.score <= 1 for row in rows)


def test_segments_mixed_language_text_at_language_boundaries(spark, corpus_dir, corpus):
    tagger = train_language_tagger(
        read_table(spark, corpus_dir, "documents").filter("doc_id < 500"),
        TrainingConfig(steps=60),
    )
    held_out_words = {
        row["lang"]: words[-40:-15]
        for row in corpus[500:]
        if len(words := split_words(row["text"])) > 300 and "|" not in words
    }
    languages = ["de", "en", "fr", "es", "de"]
    (row,) = identify_languages(
        documents_from_texts(
            spark,
            [" ".join(word for lang in languages for word in held_out_words[lang])],
        ),
        tagger,
    ).collect()
    assert [segment.lang for segment in row.segments] == languages
    assert [segment.first_word for segment in row.segments] == pytest.approx(
        [0, 25, 50, 75, 100], abs=2
    )
    assert (row.lang_pred, row.score) == ("de", pytest.approx(0.4, abs=0.03))
    assert (tagger.transitions.argmax(axis=1) == np.arange(4)).all()


def test_edge_case_rows_without_letters_are_undetermined(odd_docs):
    rows = identify_languages(
        odd_docs, train_language_tagger(odd_docs, TrainingConfig(steps=3))
    ).collect()
    expected = [
        (
            row["doc_id"],
            *(("en", 1) if any(map(str.isalpha, row["text"] or "")) else ("und", 0)),
        )
        for row in EDGE_CASE_ROWS
    ]
    assert Counter(
        (row.doc_id, row.lang_pred, round(row.score, 9)) for row in rows
    ) == Counter(expected)


def test_empty_training_set_predicts_undetermined(spark, no_docs):
    tagger = train_language_tagger(no_docs)
    assert identify_languages(
        documents_from_texts(spark, ["some words"]), tagger
    ).collect() == [(0, "und", 0.0, [])]
    assert identify_languages(no_docs, tagger).collect() == []
