"""Tests comparing the token length profile with aggregates of per-document token counts."""

from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.codec import resolve_tokenizer_path
from tallyhouse.llm.token_counts import CONTEXT_LIMITS, length_histogram, length_profile
from tests.llm.made_up import EDGE_CASE_ROWS
from tests.made_up import table


def sorted_token_counts(rows: list[dict]) -> list[int]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path().removeprefix("file://"))
    return sorted(
        map(
            len,
            tokenizer.encode_batch_fast(
                [row["text"] or "" for row in rows], add_special_tokens=False
            ),
        )
    )


def test_profile_is_exact_for_all_context_limits_and_percentiles(
    spark, corpus_dir, corpus
):
    lengths = np.array(sorted_token_counts(corpus))
    profile = queries.token_length_profile(spark, corpus_dir).collect()
    assert [row.length for row in profile] == sorted({*lengths, *CONTEXT_LIMITS})
    for row in profile:
        retained_tokens = np.minimum(lengths, row.length).sum()
        assert row[1:5] == (
            (lengths == row.length).sum(),
            (lengths > row.length).sum(),
            retained_tokens,
            lengths.sum() - retained_tokens,
        )
        assert (row.total_documents, row.total_tokens) == (len(lengths), lengths.sum())
    actual = [
        (percentile, row.length) for row in profile for percentile in row.percentiles
    ]
    assert actual == [
        (percentile, lengths[-(-percentile * len(lengths) // 100) - 1])
        for percentile in range(1, 101)
    ]


def test_merges_histograms_with_very_large_counts(spark, as_on_a_cluster):
    histograms_df = table(
        spark, [(10, 3 * 10**10), (10, 10**10), (5000, 10**10)], "length", "documents"
    )
    rows = (
        length_profile(histograms_df, [100])
        .select("length", "truncated_tokens", "percentiles")
        .collect()
    )
    assert rows == [
        (10, 5 * 10**11, list(range(1, 81))),
        (100, 14 * 10**11, []),
        (5000, 504 * 10**11, list(range(81, 101))),
    ]


def test_histogram_counts_all_edge_case_rows(odd_docs):
    assert dict(
        length_histogram(odd_docs, resolve_tokenizer_path()).collect()
    ) == Counter(sorted_token_counts(EDGE_CASE_ROWS))


def test_empty_input_returns_only_context_limit_rows(no_docs):
    assert length_profile(
        length_histogram(no_docs, resolve_tokenizer_path()), [8]
    ).collect() == [(8, 0, 0, 0, 0, [], 0, 0)]
