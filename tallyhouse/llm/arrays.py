"""Vectorised helpers for processing text within a task: size-bounded batching, word splitting and hashing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Intermediate arrays use about 20 times as much memory as the input text.
SLICE_BYTES = 3 * 2**20


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so each slice has about `SLICE_BYTES` of `text`, excluding its first row."""
    for batch in batches:
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).fill_null(0).to_numpy())
            // SLICE_BYTES
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, end - start)
    # Workers are reused across tasks and would otherwise retain their peak memory allocation.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def slice_and_coalesce_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply `slice_batches` and coalesce small slices, for operations that benefit from a shared vocabulary."""
    buffer, buffered_bytes = [], 0
    for batch in slice_batches(batches):
        if buffer and buffered_bytes + batch["text"].nbytes > SLICE_BYTES * 1.25:
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes = [], 0
        buffer.append(batch)
        buffered_bytes += batch["text"].nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from a function that maps a batch of texts to one value per text."""

    def apply(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            pa.record_batch({"text": texts}) for texts in text_batches
        ):
            yield func(batch["text"])

    return arrow_udf(apply, return_type)


class EncodedWords(NamedTuple):
    """Flattened, dictionary-encoded words: `codes` index into `vocabulary`, and `counts` gives the words per text."""

    codes: np.ndarray
    vocabulary: pa.Array
    counts: np.ndarray


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words. Texts must not be null."""
    words, counts = list_words(texts)
    encoded = words.dictionary_encode()
    return EncodedWords(
        encoded.indices.to_numpy().astype(np.int64), encoded.dictionary, counts
    )


def list_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts like `split_words`, returning a flat string array and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    counts = pc.list_value_length(word_lists).to_numpy().astype(np.int64)
    non_empty = pc.binary_length(words).to_numpy() > 0
    if not non_empty.all():
        words = words.filter(non_empty)
        counts = segmented_sum(non_empty, counts)
    return words, counts


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def hash_words(words: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word. Much faster than `hash_strings` when most words fit in 16 bytes."""
    words = words.cast(pa.large_binary())
    _, word_offsets, data = words.buffers()
    word_offsets = np.frombuffer(
        word_offsets, np.int64, len(words) + 1, 8 * words.offset
    )
    starts = word_offsets[:-1]
    sizes = np.diff(word_offsets)
    padded = b"".join([data or b"", bytes(16)])
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    masks = np.array(
        [256 ** min(max(size, 0), 8) - 1 for size in range(-8, 17)], np.uint64
    )
    low = uint64_view[starts] & masks.take(sizes + 8, mode="clip")
    high = uint64_view[starts + 8] & masks.take(sizes, mode="clip")
    hashes = mix64(low + mix64(high + mix64(np.arange(17)).take(sizes, mode="clip")))
    long_indices = np.flatnonzero(sizes > 16)
    hashes[long_indices] = hash_strings(words.take(long_indices))
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit values that maps zero to zero."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def window_hashes(symbols: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` symbols. The symbols must already be hashes."""
    hashes = np.zeros(max(len(symbols) - window_size + 1, 0), np.uint64)
    for offset in range(window_size):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += symbols[offset : offset + len(hashes)]
    return mix64(hashes)


def group_by_hash(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a permutation that groups equal 64-bit hashes together, and the size of each group."""
    # Sorting values is several times faster than argsort, so pack each index into the low bits of its sort key.
    index_bits = len(hashes).bit_length()
    packed = hashes << index_bits
    packed |= np.arange(len(hashes))
    packed.sort()
    order = packed & ((1 << index_bits) - 1)
    keys = np.right_shift(packed, index_bits, out=packed)
    ordered_hashes = hashes[order]
    colliding_keys = np.unique(
        keys[1:][(keys[1:] == keys[:-1]) & (ordered_hashes[1:] != ordered_hashes[:-1])]
    )
    starts = keys.searchsorted(colliding_keys)
    collisions = concat_ranges(
        starts, keys.searchsorted(colliding_keys, "right") - starts
    )
    sorted_collisions = collisions[
        np.lexsort([ordered_hashes[collisions], keys[collisions]])
    ]
    order[collisions], ordered_hashes[collisions] = (
        order[sorted_collisions],
        ordered_hashes[sorted_collisions],
    )
    is_boundary = np.ones(len(hashes) + 1, bool)
    is_boundary[1:-1] = ordered_hashes[1:] != ordered_hashes[:-1]
    return order, np.diff(np.flatnonzero(is_boundary))


def offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts)])


def get_run_indices(counts: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the run lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    return np.repeat(starts - offsets(counts)[:-1], counts) + np.arange(counts.sum())


def segmented_sum(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum integers over consecutive segments of the given lengths. Segments may be empty."""
    return np.diff(offsets(values)[offsets(counts)])


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(pa.array(offsets(counts), pa.int32()), values)
