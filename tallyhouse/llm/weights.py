"""Convert a suffix tree to n-gram weights, so that a text can be scored by summing over its n-grams.

A context `s` seen `n` times and followed by `t` distinct tokens scales the prediction of its suffix by two factors:

    P(w | s) / P(w | suffix of s) = t / n * (1 + max(count(s, w) - 1, 0) / (t * P(w | suffix of s)))

The first factor is assigned to the n-gram `s` and the second to `s w`. Weight records store the log10 of each as the
`gain` of a `gram`, and single-token counts as `unigram`. Records for the same n-gram are additive and share its
training `count` and `length`. The initial contexts of every text are keyed by `EMPTY`. A weights table stores the
records in packets, sharded by the hash bucket of each n-gram's last token.

N-grams that are frequent in the training data or in the texts being scored are broadcast. All other n-grams are
shuffled to the shard that holds their weight, as just a hash and a row number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.llm import arrays
from tallyhouse.llm.contexts import (
    EMPTY,
    ContextTree,
    hash_ngrams,
    find_frequent_contexts,
    get_hash_buckets,
    get_initial_context_hashes,
    read_blocks,
)
from tallyhouse.llm.frames import broadcast_with_code, materialize_to_parquet
from tallyhouse.llm.packets import (
    PACKET_SCHEMA,
    TAGGED_PACKET_SCHEMA,
    Records,
    group_by_kind,
    group_by_shard,
    concat_records,
    shuffle_packets,
    map_records,
    tag_packets,
    pack,
    salted_shard,
    select,
    shard_count,
    shard_of,
    sum_by,
    sum_records,
    sum_runs,
    unpack,
    unpack_all,
    wave_count,
)
from tallyhouse.llm.sieve import BloomFilter
from tallyhouse.operators.grouping import aggregate, union_by_name

BROADCAST_WEIGHTS = 500_000

# An n-gram that takes up less than this fraction of a shard can have all its occurrences sent to that shard.
_HOT_KEY_FRACTION = 0.1
# More weights than this saturate a wave's Bloom filter, so very large models need extra waves.
_WEIGHTS_PER_WAVE, _MOST_WAVES = 2**25, 16

_COUNT_DTYPE = np.dtype(
    [
        (name, "i8")
        for name in (
            "gram",
            "shorter",
            "role",
            "lane",
            "length",
            "count",
            "seen",
            "variety",
        )
    ]
)
# Count record roles: a token following a context, a replica of that record for another shard, or the context itself.
_TOKEN, _COPY, _CONTEXT = range(3)
_WEIGHT_DTYPE = np.dtype([("gram", "i8"), ("unigram", "i8"), ("gain", "f8")])
_STORED_WEIGHT_DTYPE = np.dtype(
    [*_WEIGHT_DTYPE.descr, ("length", "i8"), ("count", "i8")]
)
_LOOKUP_DTYPE = np.dtype([("row", "i8"), ("gram", "i8")])
_SUBTOTAL_DTYPE = np.dtype(
    [("row", "i8"), ("known", "i8"), ("base", "f8"), ("gain", "f8")]
)
# Packet kinds, in the order in which a shard reads them.
_WEIGHTS, _LOOKUPS, _SUBTOTALS = range(3)


def pack_counts(
    counts: Records, frequent_contexts: ContextTree, num_shards: int
) -> pa.RecordBatch:
    """Pack counts for `compute_ngram_weights`, salting frequent tokens across shards.

    `counts` holds the `count` of each weighted `token` following a `context`, plus that context's `suffix`, `last`
    token, `length`, `seen` and `variety`. Each non-empty context also has one record whose token is `EMPTY`.
    """
    tokens = counts["token"]
    last_tokens = counts["last"]
    is_context = counts["token"] == EMPTY
    records = {name: counts[name] for name in ("length", "count", "seen", "variety")}
    records["gram"] = np.where(
        is_context, counts["context"], hash_ngrams(counts["context"], tokens)
    )
    records["shorter"] = np.where(
        is_context | (counts["length"] == 0),
        EMPTY,
        hash_ngrams(counts["suffix"], tokens),
    )
    records["lane"] = get_hash_buckets(np.where(is_context, last_tokens, tokens))
    # A context shares its last token with all its suffixes except the empty one, which is therefore replicated.
    fan_out = frequent_contexts.fan_out(tokens, num_shards)
    num_replicas = np.where(counts["length"] == 0, fan_out, 1)
    source_idx = arrays.get_run_indices(num_replicas)
    replica_idx = arrays.concat_ranges(0, num_replicas)
    records = select(records, source_idx) | {
        "role": np.select(
            [is_context[source_idx], replica_idx > 0], [_CONTEXT, _COPY], _TOKEN
        )
    }
    shard_keys = np.where(is_context, counts["context"], tokens)
    return pack(
        records,
        _COUNT_DTYPE,
        salted_shard(
            shard_keys[source_idx],
            (last_tokens % fan_out)[source_idx] + replica_idx,
            num_shards,
        ),
    )


def compute_ngram_weights(counts: DataFrame, num_shards: int, depth: int) -> DataFrame:
    """Compute a tree's n-gram weights from the `pack_counts` output for all its retained contexts."""

    def compute_shard_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in group_by_shard(batches):
            weights = _compute_weights(unpack_all(shard, _COUNT_DTYPE), depth)
            yield pack(weights, _STORED_WEIGHT_DTYPE, weights["lane"])

    return shuffle_packets(counts, num_shards).mapInArrow(
        compute_shard_weights, PACKET_SCHEMA
    )


def sum_weights(blocks: DataFrame, weights: DataFrame, output_dir: str) -> DataFrame:
    """Compute one subtotal per wave for each `row` in `blocks`, materialized under `output_dir`.

    A row's subtotals sum to its `known` token count, their `base` of log10(count + 1), and its total n-gram `gain`.
    """
    spark = blocks.sparkSession
    partial_stats_df = map_records(
        weights,
        _STORED_WEIGHT_DTYPE,
        _summarize_by_magnitude,
        "magnitude long, rows long, longest long, opening double",
    )
    agg_exprs = {
        "rows": "sum(rows)",
        "longest": "max(longest)",
        "opening": "sum(opening)",
    }
    magnitude_stats = sorted(
        aggregate(partial_stats_df, ["magnitude"], **agg_exprs).collect(), reverse=True
    )
    cumulative_sizes = list(accumulate(stats.rows for stats in magnitude_stats))
    broadcast_thresholds = [
        2**stats.magnitude
        for stats, size in zip(magnitude_stats, cumulative_sizes)
        if size <= BROADCAST_WEIGHTS
    ]
    min_broadcast_count = min(broadcast_thresholds, default=math.inf)
    num_weights = max(cumulative_sizes, default=0)
    max_length = max((stats.longest for stats in magnitude_stats), default=1)

    total_shards = shard_count(spark, num_weights)
    hot_ngrams = find_frequent_contexts(
        blocks, max_length, _HOT_KEY_FRACTION / total_shards, 1, grams=True
    )
    hot_ngrams_broadcast = broadcast_with_code(spark, hot_ngrams.hashes)
    # Broadcast hot n-grams even if they have no weight, since they could be Bloom filter false positives.
    zero_weights = {
        "gram": hot_ngrams.hashes,
        "unigram": np.zeros_like(hot_ngrams.hashes),
        "gain": np.zeros(len(hot_ngrams.hashes)),
    }
    num_waves = max(
        wave_count(spark, int(hot_ngrams.counts[0])),
        min(math.ceil(num_weights / _WEIGHTS_PER_WAVE), _MOST_WAVES),
    )
    num_shards = math.ceil(total_shards / num_waves)

    def pack_broadcast_weights(records: Records) -> pa.RecordBatch:
        should_broadcast = (records["count"] >= min_broadcast_count) | (
            pd.Index(hot_ngrams_broadcast.value).get_indexer(records["gram"]) >= 0
        )
        return pack(
            select(records, should_broadcast),
            _WEIGHT_DTYPE,
            np.zeros(should_broadcast.sum(), np.int64),
        )

    def select_rare_weights(records: Records) -> Records:
        return select(
            {name: records[name] for name in _WEIGHT_DTYPE.names},
            records["count"] < min_broadcast_count,
        )

    def pack_rare_weights(records: Records) -> pa.RecordBatch:
        rare_weights = select_rare_weights(records)
        return tag_packets(
            _WEIGHTS,
            pack(
                rare_weights, _WEIGHT_DTYPE, shard_of(rare_weights["gram"], num_shards)
            ),
        )

    def sum_wave(wave: int) -> DataFrame:
        wave_weights_df = weights.where(col("shard") % num_waves == wave).coalesce(
            num_shards
        )
        frequent_weights = unpack_all(
            map_records(
                wave_weights_df,
                _STORED_WEIGHT_DTYPE,
                pack_broadcast_weights,
                PACKET_SCHEMA,
            ).collect(),
            _WEIGHT_DTYPE,
        )
        weight_table = _WeightTable(concat_records([frequent_weights, zero_weights]))
        lookup_broadcast = broadcast_with_code(
            spark,
            (
                weight_table,
                BloomFilter(
                    wave_weights_df,
                    _STORED_WEIGHT_DTYPE,
                    lambda records: select_rare_weights(records)["gram"],
                    num_weights // num_waves,
                ),
            ),
        )
        initial_gain = (
            math.fsum(stats.opening for stats in magnitude_stats) if wave == 0 else 0.0
        )
        lookups_df = _emit_ngram_lookups(
            blocks,
            lookup_broadcast,
            (wave, num_waves),
            max_length,
            initial_gain,
            num_shards,
        )
        packets_df = lookups_df.union(
            map_records(
                wave_weights_df,
                _STORED_WEIGHT_DTYPE,
                pack_rare_weights,
                TAGGED_PACKET_SCHEMA,
            )
        )
        subtotals_df = materialize_to_parquet(
            _look_up_weights(packets_df, num_shards), f"{output_dir}/{wave}"
        )
        lookup_broadcast.destroy()
        return subtotals_df

    return union_by_name([sum_wave(wave) for wave in range(num_waves)])


def _compute_weights(counts: Records, depth: int) -> Records:
    """Compute weights and their hash bucket (`lane`) from `_COUNT_DTYPE` records, which must include all suffixes."""
    ngram, length, count, context_count, distinct_tokens = (
        counts[name] for name in ("gram", "length", "count", "seen", "variety")
    )
    is_context = counts["role"] == _CONTEXT
    gain = np.zeros(len(ngram))
    gain[is_context] = np.log10(distinct_tokens[is_context] / context_count[is_context])
    level_idx = np.flatnonzero(length == 0)
    probs = (count[level_idx] + 1) / (
        context_count[level_idx] + distinct_tokens[level_idx] + 1
    )
    for context_length in range(1, length.max() + 1):
        suffix_index = pd.Index(ngram[level_idx])
        level_idx = np.flatnonzero((length == context_length) & ~is_context)
        backoff_mass = (
            distinct_tokens[level_idx]
            * probs[suffix_index.get_indexer(counts["shorter"][level_idx])]
        )
        probs = (count[level_idx] - 1 + backoff_mass) / context_count[level_idx]
        gain[level_idx] = np.log10(1 + (count[level_idx] - 1) / backoff_mass)
    weights = {
        "gram": np.where(
            is_context & np.isin(ngram, get_initial_context_hashes(depth)), EMPTY, ngram
        ),
        "unigram": np.where(length == 0, count, 0),
        "gain": gain,
        "length": length + ~is_context,
        "count": np.where(is_context, context_count, count),
        "lane": counts["lane"],
    }
    return select(weights, counts["role"] != _COPY)


def _summarize_by_magnitude(weights: Records) -> pa.RecordBatch:
    """Count weights and sum their initial-context gain by `magnitude`, which is floor(log2(count))."""
    magnitudes = np.frexp(weights["count"])[1] - 1
    is_initial = weights["gram"] == EMPTY
    row_counts = np.bincount(magnitudes)
    max_lengths = np.full(len(row_counts), weights["length"].max())
    initial_gains = np.bincount(magnitudes, weights["gain"] * is_initial)
    return pa.record_batch(
        {
            "magnitude": np.arange(len(row_counts)),
            "rows": row_counts,
            "longest": max_lengths,
            "opening": initial_gains,
        }
    )


def _emit_ngram_lookups(
    blocks: DataFrame,
    lookup_broadcast: Broadcast,
    wave: tuple[int, int],
    max_length: int,
    initial_gain: float,
    num_shards: int,
) -> DataFrame:
    """Emit two packet kinds: per-row subtotals of broadcast weights, and lookups for other n-grams that may have a weight."""

    def emit_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight_table, bloom_filter = lookup_broadcast.value
        for first_row, tokens in read_blocks(batches):
            token_rows = arrays.get_run_indices(tokens.counts)
            positions = np.flatnonzero(tokens.in_wave(*wave))
            ngrams = np.full(len(positions), EMPTY)
            subtotals = np.zeros((3, len(tokens.counts)))
            lookups = []
            for length in range(1, max_length + 1):
                ngrams = tokens.lengthen(ngrams, positions, length, grams=True)
                matched_idx, components = weight_table.look_up(ngrams)
                matched_rows = token_rows[positions[matched_idx]]
                subtotals += [
                    np.bincount(matched_rows, component, len(tokens.counts))
                    for component in components
                ]
                is_candidate = bloom_filter.passes(ngrams)
                is_candidate[matched_idx] = False
                lookup_idx = np.flatnonzero(is_candidate)
                lookups.append((token_rows[positions[lookup_idx]], ngrams[lookup_idx]))
                # An n-gram can have a weight only if its suffix has one.
                is_candidate[matched_idx] = True
                positions = positions.compress(is_candidate)
                ngrams = ngrams.compress(is_candidate)
            lookup_rows, ngrams = map(np.concatenate, zip(*lookups))
            sort_order = np.argsort(lookup_rows, kind="stable")
            row_ids = first_row + np.arange(len(tokens.counts))
            lookup_rows = lookup_rows[sort_order]
            ngrams = ngrams[sort_order]
            yield tag_packets(
                _LOOKUPS,
                pack(
                    [first_row + lookup_rows, ngrams],
                    _LOOKUP_DTYPE,
                    shard_of(ngrams, num_shards),
                ),
            )
            known, base, gain = subtotals
            yield tag_packets(
                _SUBTOTALS,
                _pack_subtotals(
                    [row_ids, known, base, gain + initial_gain], num_shards
                ),
            )

    return blocks.mapInArrow(emit_packets, TAGGED_PACKET_SCHEMA)


def _look_up_weights(packets: DataFrame, num_shards: int) -> DataFrame:
    """Resolve n-gram lookups and add their weights to the incoming subtotals, returning one subtotal per row."""

    def resolve_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in group_by_shard(batches):
            weight_table = _WeightTable(unpack_all([], _WEIGHT_DTYPE))
            for kind, group in group_by_kind(shard):
                if kind == _WEIGHTS:
                    weight_table = _WeightTable(unpack_all(group, _WEIGHT_DTYPE))
                elif kind == _LOOKUPS:
                    for lookups in unpack(group, _LOOKUP_DTYPE):
                        matched_idx, components = weight_table.look_up(lookups["gram"])
                        columns = dict(
                            zip(
                                _SUBTOTAL_DTYPE.names,
                                [lookups["row"][matched_idx], *components],
                            )
                        )
                        yield _pack_subtotals(
                            list(sum_runs(columns, ["row"]).values()), num_shards
                        )
                else:
                    for subtotals in unpack(group, _SUBTOTAL_DTYPE):
                        yield _pack_subtotals(
                            [subtotals[name] for name in _SUBTOTAL_DTYPE.names],
                            num_shards,
                        )

    def sum_subtotals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in group_by_shard(batches):
            yield pa.record_batch(sum_records(shard, _SUBTOTAL_DTYPE, ["row"]))

    subtotals_df = shuffle_packets(packets, num_shards, "kind").mapInArrow(
        resolve_lookups, PACKET_SCHEMA
    )
    return shuffle_packets(subtotals_df, num_shards).mapInArrow(
        sum_subtotals, "row long, known long, base double, gain double"
    )


def _pack_subtotals(fields: list[np.ndarray], num_shards: int) -> pa.RecordBatch:
    return pack(
        fields,
        _SUBTOTAL_DTYPE,
        shard_of(arrays.mix64(fields[0]).view(np.int64), num_shards),
    )


class _WeightTable:
    """Lookup table of weights summed per n-gram, built from `_WEIGHT_DTYPE` records."""

    def __init__(self, records: Records):
        totals = sum_by(records, ["gram"])
        self._grams = pd.Index(totals["gram"])
        self._base = np.log10(totals["unigram"] + 1)
        self._gain = totals["gain"]

    def look_up(self, ngrams: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the indices of the `ngrams` found in the table, and their `known`, `base` and `gain` values."""
        table_idx = self._grams.get_indexer(ngrams)
        matched_idx = np.flatnonzero(table_idx >= 0)
        table_idx = table_idx[matched_idx]
        base = self._base[table_idx]
        return matched_idx, [(base > 0).astype(np.int64), base, self._gain[table_idx]]
