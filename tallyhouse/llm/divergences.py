"""Kullback-Leibler (KL) divergence, in bits, of suffix-tree contexts from their suffix in the head of the tree.

With a large vocabulary, any sample diverges by chance. A leave-one-out estimate corrects for this by scoring each
occurrence against the counts of all others, so it is positive only if the context helps predict held-out tokens.

Each candidate record holds the `count` of a `token` after a `context`, the context's total count (`seen`), its
number of distinct next tokens (`variety`) and its `suffix`. Tokens that follow it only once are pooled as `EMPTY`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm import arrays
from tallyhouse.llm.contexts import EMPTY, ContextTree, hash_ngrams
from tallyhouse.llm.packets import (
    PACKET_SCHEMA,
    Records,
    group_by_kind,
    group_by_shard,
    shuffle_packets,
    tag_packets,
    pack,
    salted_shard,
    select,
    shard_of,
    sum_by,
    unpack,
    unpack_all,
)

TERM_DTYPE = np.dtype([("context", "i8"), ("divergence", "f8")])

_SUFFIX_COUNT_DTYPE = np.dtype([("gram", "i8"), ("count", "i8"), ("seen", "i8")])
_CANDIDATE_COUNT_DTYPE = np.dtype(
    [(name, "i8") for name in ("gram", "context", "count", "seen", "variety")]
)
# Packet kinds, in the order each shard reads them.
_IN_SUFFIXES, _SAMPLES, _TERMS = range(3)


def pack_suffix_counts(
    counts: Records, frequent_contexts: ContextTree, num_shards: int
) -> pa.RecordBatch:
    """Pack the head's counts as the baseline for candidates, replicating frequent tokens to all their salted shards."""
    counts = select(counts, _needs_suffix(counts))
    num_replicas = frequent_contexts.fan_out(counts["token"], num_shards)
    source_indices = arrays.get_run_indices(num_replicas)
    ngrams = hash_ngrams(counts["context"], counts["token"])
    fields = [
        field[source_indices] for field in (ngrams, counts["count"], counts["seen"])
    ]
    shard_ids = salted_shard(
        counts["token"][source_indices],
        arrays.concat_ranges(0, num_replicas),
        num_shards,
    )
    return tag_packets(_IN_SUFFIXES, pack(fields, _SUFFIX_COUNT_DTYPE, shard_ids))


def pack_candidate_counts(
    counts: Records, frequent_contexts: ContextTree, num_shards: int
) -> pa.RecordBatch:
    """Pack the candidate counts for scoring, salting frequent tokens across shards."""
    needs_suffix = _needs_suffix(counts)
    local_counts = select(counts, ~needs_suffix & (counts["count"] > 0))
    counts = select(counts, needs_suffix)
    term_packets = _pack_terms(
        _compute_terms(local_counts, np.where(local_counts["token"] == EMPTY, -1, 0)),
        num_shards,
    )
    shard_ids = salted_shard(
        counts["token"],
        counts["context"] % frequent_contexts.fan_out(counts["token"], num_shards),
        num_shards,
    )
    candidate_packets = pack(
        counts | {"gram": hash_ngrams(counts["suffix"], counts["token"])},
        _CANDIDATE_COUNT_DTYPE,
        shard_ids,
    )
    return pa.concat_batches(
        [tag_packets(_SAMPLES, candidate_packets), tag_packets(_TERMS, term_packets)]
    )


def compute_divergence_terms(count_packets: DataFrame, num_shards: int) -> DataFrame:
    """Combine suffix and candidate packets into `TERM_DTYPE` packets, sharded by context.

    The terms of each context sum to its divergence.
    """

    def score_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in group_by_shard(batches):
            for kind, group in group_by_kind(shard):
                if kind == _IN_SUFFIXES:
                    suffix_counts = unpack_all(group, _SUFFIX_COUNT_DTYPE)
                    ngram_index = pd.Index(suffix_counts["gram"])
                    inverse_probs = (suffix_counts["seen"] - 1) / (
                        suffix_counts["count"] - 1
                    )
                elif kind == _SAMPLES:
                    for candidates in unpack(group, _CANDIDATE_COUNT_DTYPE):
                        weight = (candidates["count"] - 2) * inverse_probs[
                            ngram_index.get_indexer(candidates["gram"])
                        ]
                        yield _pack_terms(
                            _compute_terms(candidates, weight), num_shards
                        )
                else:
                    for terms in unpack(group, TERM_DTYPE):
                        yield _pack_terms(terms, num_shards)

    return shuffle_packets(count_packets, num_shards, "kind").mapInArrow(
        score_candidates, PACKET_SCHEMA
    )


def _needs_suffix(counts: Records) -> np.ndarray:
    """Return a mask of the tokens that still have weight in their context when one occurrence is left out."""
    return (counts["count"] > 2) & (counts["token"] != EMPTY)


def _compute_terms(counts: Records, numerator_offset: np.ndarray) -> Records:
    likelihood_ratios = (counts["variety"] + numerator_offset) / (counts["seen"] - 1)
    return {
        "context": counts["context"],
        "divergence": counts["count"] / counts["seen"] * np.log2(likelihood_ratios),
    }


def _pack_terms(terms: Records, num_shards: int) -> pa.RecordBatch:
    totals = sum_by(terms, ["context"])
    return pack(totals, TERM_DTYPE, shard_of(totals["context"], num_shards))
