"""Tokenization and frequent-context mining for a suffix-tree language model.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token. A null text is
treated as empty, so it contains only that token. A token's context is the preceding tokens in reverse order,
padded with end-of-text tokens before the start of the text. Tokens and contexts are identified by 64-bit hashes,
and a single-token context has the hash of that token. An n-gram is a context plus the token that follows it, and
has the same hash as the context made of those tokens.

Texts are tokenized and hashed once, into a materialized table of blocks that all later passes read.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from tallyhouse.llm import arrays
from tallyhouse.llm.frames import materialize_packed, text_or_empty
from tallyhouse.llm.packets import (
    PACKET_SCHEMA,
    group_by_shard,
    shuffle_packets,
    pack,
    select,
    shard_count,
    shard_of,
    sum_records,
)

# Hashes of the empty context and the end-of-text token.
EMPTY, END = 0, -1

_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)
_BLOCK_SCHEMA = "first_row long, doc_id array<long>, n_tokens array<long>, vocabulary binary, codes binary"
_CONTEXT_COUNT_DTYPE = np.dtype([("context", "i8"), ("suffix", "i8"), ("count", "i8")])
# Only contexts that repeat within a block are emitted, so they need fewer shards than the tokens would.
_TOKENS_PER_REPORT = 4


def extend_context_hashes(
    contexts: np.ndarray, lengths: np.ndarray | int, preceding_tokens: np.ndarray | int
) -> np.ndarray:
    """Return the hashes of contexts of the given lengths after prepending one token to each."""
    return contexts + np.multiply(
        np.power(_HASH_MULTIPLIER, np.arange(np.max(lengths, initial=0) + 1))[lengths],
        preceding_tokens,
    )


def hash_ngrams(contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Return the hashes of the n-grams formed by appending a token to each context."""
    return contexts * _HASH_MULTIPLIER + tokens


def get_initial_context_hashes(depth: int) -> np.ndarray:
    """Return the context hashes of a text's first token, for lengths 1 to `depth`."""
    return np.cumsum(
        extend_context_hashes(np.full(depth, EMPTY), np.arange(depth), END)
    )


def get_hash_buckets(symbols: np.ndarray) -> np.ndarray:
    """Return the top byte of each token hash, which selects the pass for contexts and n-grams ending in that token."""
    return (symbols >> 56) & 255


class Tokens:
    """Concatenated tokens of several texts: `codes` index the `vocabulary` hashes, and `counts` are tokens per text."""

    def __init__(self, vocabulary: np.ndarray, codes: np.ndarray, counts: np.ndarray):
        self.vocabulary = vocabulary
        self.codes = codes
        self.counts = counts
        self.symbols = vocabulary[codes]
        # For the first text this index is -1, which wraps around to the last text's end-of-text token.
        self._ends_before = np.repeat(arrays.offsets(counts)[:-1] - 1, counts)

    def renamed(self, vocabulary: np.ndarray) -> Tokens:
        """Return a shallow copy whose codes map to the symbols of a different vocabulary."""
        remapped = copy.copy(self)
        remapped.vocabulary, remapped.symbols = vocabulary, vocabulary[self.codes]
        return remapped

    def lengthen(
        self,
        contexts: np.ndarray,
        positions: np.ndarray,
        length: int,
        grams: bool = False,
    ) -> np.ndarray:
        """Extend the context hashes at `positions` (n-gram hashes if `grams`) from `length - 1` to `length` tokens."""
        return extend_context_hashes(
            contexts, length - 1, self.earlier(positions, length - grams)
        )

    def earlier(self, positions: np.ndarray, lag: np.ndarray | int) -> np.ndarray:
        """Return the tokens `lag` places before `positions`, padding with the end-of-text token."""
        return self.symbols[np.maximum(positions - lag, self._ends_before[positions])]

    def in_wave(self, pass_index: int, num_passes: int) -> np.ndarray:
        """Return a mask of the tokens whose hash bucket is assigned to the given pass."""
        return (np.arange(256) % num_passes == pass_index)[
            get_hash_buckets(self.vocabulary)
        ][self.codes]


def store_blocks(docs: DataFrame, path: str) -> DataFrame:
    """Tokenize all texts and write the blocks to a new directory. Rows in a block are numbered from `first_row`."""
    return materialize_packed(_build_token_blocks(docs), path)


def _build_token_blocks(docs: DataFrame) -> DataFrame:
    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_and_coalesce_batches(batches):
            vocabulary, codes, counts = _split(batch["text"])
            # Grouping bytes of the same significance improves compression.
            byte_planes = codes.astype("<u4").view(np.uint8).reshape(-1, 4).T
            yield pa.record_batch(
                {
                    "first_row": batch["row"][:1],
                    "doc_id": arrays.to_list_array(batch["doc_id"], [len(batch)]),
                    "n_tokens": arrays.to_list_array(counts, [len(batch)]),
                    "vocabulary": [vocabulary.tobytes()],
                    "codes": [
                        pa.compress(np.concatenate(byte_planes), "zstd", asbytes=True)
                    ],
                }
            )

    doc_id_col = (
        (col("doc_id") if "doc_id" in docs.columns else lit(None))
        .cast("long")
        .alias("doc_id")
    )
    texts = docs.select(
        monotonically_increasing_id().alias("row"), doc_id_col, text_or_empty()
    )
    return texts.mapInArrow(tokenize_batches, _BLOCK_SCHEMA)


def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Tokens]]:
    """Yield the first row number and the decompressed tokens of each block."""
    for batch in batches:
        for first_row, _, n_tokens, vocabulary, compressed_codes in zip(*batch.columns):
            counts = n_tokens.values.to_numpy()
            byte_planes = np.frombuffer(
                pa.decompress(compressed_codes.as_buffer(), 4 * counts.sum(), "zstd"),
                np.uint8,
            )
            codes = np.zeros(counts.sum(), np.uint32)
            for plane in byte_planes.reshape(4, -1)[::-1]:
                codes <<= 8
                codes |= plane
            yield first_row.as_py(), Tokens(
                np.frombuffer(vocabulary.as_py(), np.int64),
                codes.astype(np.int64),
                counts,
            )


def _split(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize texts and return the vocabulary, codes and counts for `Tokens`."""
    words, counts = arrays.list_words(pc.ascii_lower(texts))
    codes, vocabulary = pd.factorize(arrays.hash_words(words).view(np.int64))
    return (
        np.append(vocabulary, END),
        np.insert(codes, np.cumsum(counts), len(vocabulary)),
        counts + 1,
    )


class ContextTree(NamedTuple):
    """A suffix tree stored as parallel arrays, with one state per context.

    `parents` holds the state of each context's longest proper suffix. State 0 is the empty context, whose count
    is the total number of tokens.
    """

    hashes: np.ndarray
    parents: np.ndarray
    counts: np.ndarray

    def descend(self, tokens: Tokens) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each context length from 0, yield the token positions whose context is in the tree, and their states."""
        state_index = pd.Index(self.hashes)
        positions = np.arange(len(tokens.codes))
        states = np.zeros(len(tokens.codes), np.int64)
        length = 0
        while len(positions):
            yield positions, states
            length += 1
            states = state_index.get_indexer(
                tokens.lengthen(self.hashes[states], positions, length)
            )
            matched = np.flatnonzero(states > 0)
            positions = positions[matched]
            states = states[matched]

    def longest(
        self, tokens: Tokens, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the longest context in the tree for each of `positions`.

        Returns its state, its length and the hash of the context that is one token longer.
        """
        state_index = pd.Index(self.hashes)
        active = np.arange(len(positions))
        length = 0
        longest_states = np.zeros(len(positions), np.int32)
        lengths = np.zeros(len(positions), np.int16)
        next_hashes = np.full(len(positions), EMPTY)
        while len(active):
            length += 1
            next_hashes[active] = hashes = tokens.lengthen(
                next_hashes[active], positions[active], length
            )
            states = state_index.get_indexer(hashes)
            matched = np.flatnonzero(states > 0)
            active, states = active[matched], states[matched]
            longest_states[active], lengths[active] = states, length
        return longest_states, lengths, next_hashes

    def abbreviated(self, symbols: np.ndarray) -> np.ndarray:
        """Replace each token hash that is a context in the tree with its much smaller state index."""
        states = pd.Index(self.hashes).get_indexer(symbols)
        return np.where(states > 0, states, symbols)

    def expanded(self, symbols: np.ndarray) -> np.ndarray:
        """Convert the output of `abbreviated` back to token hashes."""
        deltas = np.append(self.hashes - np.arange(len(self.hashes)), 0)
        return (
            symbols
            + deltas[
                np.minimum(symbols.view(np.uint64), len(self.hashes)).view(np.int64)
            ]
        )

    def outline(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and last token of each state's context."""
        lengths = np.zeros_like(self.hashes)
        last_tokens = np.full_like(self.hashes, EMPTY)
        active = states = np.arange(1, len(self.hashes))
        while len(active):
            lengths[active] += 1
            last_tokens[active], states = self.hashes[states], self.parents[states]
            active = active[states > 0]
            states = states[states > 0]
        return lengths, last_tokens

    def fan_out(self, symbols: np.ndarray, num_shards: int) -> np.ndarray:
        """Return how many shards to salt each token or context across so that it fills at most half of any shard."""
        states = pd.Index(self.hashes).get_indexer(symbols)
        frequencies = np.where(states > 0, self.counts[states], 0) / max(
            self.counts[0], 1
        )
        return np.clip(np.ceil(2 * frequencies * num_shards), 1, num_shards).astype(
            np.int64
        )


def find_frequent_contexts(
    docs: DataFrame, depth: int, min_support: float, min_count: int, grams: bool = False
) -> ContextTree:
    """Build a tree of all contexts of up to `depth` tokens that meet both `min_count` and `min_support`.

    `docs` holds documents or their token blocks, and `min_support` is a fraction of all tokens. If `grams` is set,
    the tree holds the n-grams ending in each token instead.

    Each block emits only the contexts above half of `min_support` locally, so support is underestimated by at most
    that much. The tree therefore includes some rarer contexts, but never more than 2 / `min_support` per length.
    """
    blocks = (
        _build_token_blocks(docs.select("text")) if "text" in docs.columns else docs
    )
    (total_tokens,) = (
        blocks.selectExpr("explode(n_tokens) AS n")
        .selectExpr("coalesce(sum(n), 0)")
        .first()
    )
    global_threshold = (
        max(min_count, min_support * total_tokens) - min_support / 2 * total_tokens
    )
    num_shards = math.ceil(
        shard_count(docs.sparkSession, total_tokens) / _TOKENS_PER_REPORT
    )

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, tokens in read_blocks(batches):
            positions = np.arange(len(tokens.codes))
            contexts = np.full(len(tokens.codes), EMPTY)
            local_threshold = min_support / 2 * len(positions)
            partial_counts = [(positions[:0],) * len(_CONTEXT_COUNT_DTYPE)]
            for length in range(1, depth + 1):
                extended = tokens.lengthen(contexts, positions, length, grams)
                # Counting by the low hash bits is a cheap prefilter that drops most rare contexts but no frequent ones.
                buckets = extended & ((1 << len(positions).bit_length()) - 1)
                candidates = np.flatnonzero(
                    (np.bincount(buckets) > local_threshold)[buckets]
                )
                order, counts = arrays.group_by_hash(extended[candidates])
                frequent = candidates[
                    order[np.repeat(counts > local_threshold, counts)]
                ]
                counts = counts[counts > local_threshold]
                representatives = frequent[arrays.offsets(counts)[:-1]]
                partial_counts.append(
                    (extended[representatives], contexts[representatives], counts)
                )
                positions = positions[frequent]
                contexts = extended[frequent]
            fields = list(map(np.concatenate, zip(*partial_counts)))
            yield pack(fields, _CONTEXT_COUNT_DTYPE, shard_of(fields[0], num_shards))

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in group_by_shard(batches):
            totals = sum_records(shard, _CONTEXT_COUNT_DTYPE, ["context", "suffix"])
            yield pa.record_batch(select(totals, totals["count"] >= global_threshold))

    shuffled = shuffle_packets(
        blocks.mapInArrow(emit_partial_counts, PACKET_SCHEMA), num_shards
    )
    context_counts = (
        shuffled.mapInArrow(merge_counts, "context long, suffix long, count long")
        .toArrow()
        .sort_by("context")
    )
    hashes, suffixes, counts = map(
        np.append,
        (EMPTY, EMPTY, total_tokens),
        (column.to_numpy() for column in context_counts),
    )
    return ContextTree(hashes, pd.Index(hashes).get_indexer(suffixes), counts)
