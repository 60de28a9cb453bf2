"""Suffix tree contexts that extend beyond the broadcast head. Their number grows with the corpus.

A branch consists of a root context that extends the head by one token, plus all longer contexts with that suffix.
It is keyed by the hash of its root context and counted in a single shard. The head contains all frequent contexts,
so each branch covers only a small fraction of the training tokens.

A branch table stores packets of `BRANCH_DTYPE` records: the `count` of each `token` after each `context`. Tokens that
follow a context only once are aggregated into one `EMPTY` record, present for every context. Each record also stores
the context's `length`, occurrence count (`seen`), number of distinct next tokens (`variety`), longest `suffix` and
`branch`, along with the head state that the branch extends (`parent`).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm import arrays
from tallyhouse.llm.contexts import (
    EMPTY,
    ContextTree,
    Tokens,
    hash_ngrams,
    get_hash_buckets,
    extend_context_hashes,
    read_blocks,
)
from tallyhouse.llm.frames import broadcast_with_code, materialize_packed
from tallyhouse.llm.packets import (
    PACKET_SCHEMA,
    Records,
    group_by_shard,
    shuffle_packets,
    pack,
    select,
    shard_count,
    shard_of,
    unpack_all,
    wave_count,
)
from tallyhouse.operators.grouping import union_by_name

_FIELDS = (
    "branch",
    "parent",
    "length",
    "suffix",
    "context",
    "seen",
    "variety",
    "token",
    "count",
)
BRANCH_DTYPE = np.dtype([(name, "i8") for name in _FIELDS])

# Growing branches takes several times the memory of the histories, so process each shard in batches of about this size.
_HISTORIES_AT_ONCE = 400_000


def history_fields(depth: int) -> list[tuple[str, str]]:
    """Return the history schema: a token, its longest head context's state and length, and earlier tokens in reverse.

    Tokens known to the head are stored in `abbreviated` form, which keeps packets compact even with few records.
    """
    return [
        ("token", "i8"),
        ("state", "i4"),
        ("length", "i2"),
        *((f"earlier{step}", "i8") for step in range(depth)),
    ]


def grow_branches(
    blocks_df: DataFrame,
    head: ContextTree,
    depth: int,
    min_count: int,
    min_divergence: float,
    output_dir: str,
) -> DataFrame:
    """Build branches meeting `min_count`, keeping longer contexts that meet both thresholds and their suffixes.

    Branches are built in waves and materialised under `output_dir`. Root contexts are not tested for divergence here
    because their suffix counts belong to the head. Output packets are sharded by branch, using the shard count for
    the full corpus.
    """
    spark = blocks_df.sparkSession
    total_tokens = int(head.counts[0])
    history_dtype = np.dtype(history_fields(depth))
    total_shards = shard_count(spark, total_tokens)
    num_waves = wave_count(spark, total_tokens)
    head_broadcast = broadcast_with_code(spark, head)

    def grow_wave(wave: int, num_shards: int) -> DataFrame:
        def emit_histories(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, tokens in read_blocks(batches):
                # Wrapping around is safe: a block and the context of its first token both finish with an end marker.
                positions = np.flatnonzero(np.roll(tokens.in_wave(wave, num_waves), 1))
                branches, histories = _extract_histories(
                    head_broadcast.value, tokens, positions, depth
                )
                yield pack(histories, history_dtype, shard_of(branches, num_shards))

        histories_df = blocks_df.mapInArrow(emit_histories, PACKET_SCHEMA)
        return materialize_packed(
            shuffle_packets(histories_df, num_shards).mapInArrow(
                grow_partition, PACKET_SCHEMA
            ),
            f"{output_dir}/{wave}",
        )

    def grow_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in group_by_shard(batches):
            for histories in _partition_by_branch(
                unpack_all(shard, history_dtype), head_broadcast.value
            ):
                for records in _grow_shard_branches(
                    histories, head_broadcast.value, depth, min_count, min_divergence
                ):
                    yield pack(
                        records, BRANCH_DTYPE, shard_of(records["branch"], total_shards)
                    )

    wave_fractions = enumerate(_compute_wave_fractions(head, num_waves))
    branches_df = union_by_name(
        [
            grow_wave(wave, max(math.ceil(fraction * total_shards), 1))
            for wave, fraction in wave_fractions
        ]
    )
    head_broadcast.destroy()
    return branches_df


def _compute_wave_fractions(head: ContextTree, num_waves: int) -> np.ndarray:
    """Estimate the fraction of tokens in each wave, assuming those missing from the head are evenly distributed."""
    is_unigram = head.outline()[0] == 1
    total_tokens = head.counts[0]
    known_counts = np.bincount(
        get_hash_buckets(head.hashes[is_unigram]) % num_waves,
        head.counts[is_unigram],
        num_waves,
    )
    return (known_counts + (total_tokens - known_counts.sum()) / num_waves) / max(
        total_tokens, 1
    )


def _extract_histories(
    head: ContextTree, tokens: Tokens, positions: np.ndarray, depth: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return branch hashes and `history_fields` columns for tokens at `positions` whose contexts exceed the head."""
    states, lengths, branches = head.longest(tokens, positions)
    # Sorting by length groups histories with the same empty fields, which improves compression.
    ends = np.cumsum(np.bincount(lengths, minlength=depth + 1))
    selected = np.argsort(lengths, kind="stable")[: np.count_nonzero(lengths < depth)]
    positions = positions[selected]
    lengths = lengths[selected]
    compact_tokens = tokens.renamed(head.abbreviated(tokens.vocabulary))
    preceding = np.full((depth, len(positions)), EMPTY)
    for step, end in enumerate(ends[:depth][::-1]):
        preceding[step, :end] = compact_tokens.earlier(
            positions[:end], lengths[:end] + step + 1
        )
    return branches[selected], [
        compact_tokens.symbols[positions],
        states[selected],
        lengths,
        *preceding,
    ]


def _partition_by_branch(histories: Records, head: ContextTree) -> Iterator[Records]:
    """Hash-partition a shard's histories so that each branch stays in a single partition."""
    branches = extend_context_hashes(
        head.hashes[histories["state"]],
        histories["length"],
        head.expanded(histories["earlier0"]),
    )
    num_partitions = math.ceil(len(branches) / _HISTORIES_AT_ONCE)
    partition_ids = (branches % num_partitions).astype(
        np.min_scalar_type(num_partitions)
    )
    return (
        select(histories, partition_ids == partition_id)
        for partition_id in range(num_partitions)
    )


def _grow_shard_branches(
    histories: Records,
    head: ContextTree,
    depth: int,
    min_count: int,
    min_divergence: float,
) -> Iterator[Records]:
    """Yield the branch records of one shard. Divergence uses leave-one-out counts, as in the head."""
    states = histories["state"]
    lengths = histories["length"]
    rows = np.arange(len(states))
    hashes = head.hashes
    suffixes = states
    suffix_probs = np.ones(len(states))
    levels, branches = [], None
    for step in range(depth):
        contexts = extend_context_hashes(
            hashes[suffixes],
            lengths[rows] + step,
            head.expanded(histories[f"earlier{step}"][rows]),
        )
        order, support = arrays.group_by_hash(contexts)
        order = order[np.repeat(support >= min_count, support)]
        support = support[support >= min_count]
        first_indices = order[arrays.offsets(support)[:-1]]
        context_ids = arrays.get_run_indices(support)
        suffix_hashes = hashes
        hashes = contexts[first_indices]
        suffixes = suffixes[first_indices]
        source_rows = rows[first_indices]
        rows = rows[order]
        suffix_probs = suffix_probs[order]
        branches = branches[suffixes] if step else hashes

        tokens = head.expanded(histories["token"][rows])
        order, counts = arrays.group_by_hash(hash_ngrams(hashes[context_ids], tokens))
        ngram_indices = order[arrays.offsets(counts)[:-1]]
        ngram_contexts = context_ids[ngram_indices]
        is_singleton = counts == 1
        num_distinct = np.bincount(ngram_contexts, minlength=len(support))
        loo_totals = support[ngram_contexts] - 1
        mass = (
            np.maximum(counts - 2, 0) / suffix_probs[ngram_indices]
            + num_distinct[ngram_contexts]
            - is_singleton
        )
        divergence = (
            np.bincount(
                ngram_contexts, counts * np.log2(mass / loo_totals), len(support)
            )
            / support
        )

        repeated = np.flatnonzero(~is_singleton)
        record_contexts = np.append(np.arange(len(support)), ngram_contexts[repeated])
        context_columns = (
            branches,
            states[source_rows],
            lengths[source_rows] + step + 1,
            suffix_hashes[suffixes],
            hashes,
            support,
            num_distinct,
        )
        records = select(dict(zip(_FIELDS, context_columns)), record_contexts)
        records["token"] = np.append(
            np.full(len(support), EMPTY), tokens[ngram_indices[repeated]]
        )
        records["count"] = np.append(
            num_distinct
            - np.bincount(ngram_contexts[repeated], minlength=len(support)),
            counts[repeated],
        )
        levels.append(
            (
                records,
                record_contexts,
                suffixes,
                (divergence >= min_divergence) | (step == 0),
            )
        )

        extendable = np.flatnonzero((lengths[rows] + step + 1 < depth)[order])
        suffix_probs = np.repeat(np.maximum(counts - 1, 1) / loo_totals, counts)[
            extendable
        ]
        rows = rows[order[extendable]]
        suffixes = context_ids[order[extendable]]

    required_suffixes = np.empty(0, np.int64)
    for records, ngram_contexts, suffixes, keep_mask in reversed(levels):
        keep_mask[required_suffixes] = True
        required_suffixes = suffixes[keep_mask]
        keep_indices = np.flatnonzero(keep_mask[ngram_contexts])
        yield select(records, keep_indices[np.argsort(ngram_contexts[keep_indices])])
