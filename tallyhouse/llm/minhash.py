"""Shingling, MinHash banding and exact Jaccard similarity for the texts within a single task."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm import arrays

_SHINGLES_PER_PRODUCT = 2048


class Banding(NamedTuple):
    """LSH parameters for a signature of `bands` bands, each with `rows` MinHash values."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity match in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(threshold: float, recall: float, max_hashes: int) -> Banding:
    """Return the banding with the most rows per band (fewest false positives) that reaches `recall` at `threshold`."""
    for rows in range(max_hashes, 0, -1):
        if Banding(max_hashes // rows, rows).recall(threshold) >= recall:
            bands = (
                math.log1p(-recall) / math.log1p(-(threshold**rows))
                if threshold < 1
                else 1
            )
            return Banding(math.ceil(bands), rows)
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
    )


class Shingles(NamedTuple):
    """The concatenated shingle `hashes` of a batch of texts, with their per-text `counts`."""

    hashes: np.ndarray
    counts: np.ndarray


def shingle(texts: pa.Array, size: int) -> Shingles:
    """Hash every n-gram of `size` lower-cased words. Shorter texts are padded to produce a single shingle."""
    words = arrays.split_words(pc.utf8_lower(texts))
    padded_lengths = np.maximum(words.counts, size)
    starts = arrays.offsets(padded_lengths)[:-1]
    word_hashes = np.zeros(padded_lengths.sum(), np.uint64)
    word_hashes[arrays.concat_ranges(starts, words.counts)] = arrays.hash_strings(
        words.vocabulary
    )[words.codes]
    counts = padded_lengths - size + 1
    return Shingles(
        arrays.window_hashes(word_hashes, size)[arrays.concat_ranges(starts, counts)],
        counts,
    )


def compute_band_hashes(shingles: Shingles, banding: Banding) -> np.ndarray:
    """Return a matrix of band hashes with shape (texts, bands). Each band uses different permutations."""
    multipliers = arrays.mix64(
        np.arange(1, banding.bands * banding.rows + 1)
    ) | np.uint64(1)
    starts = arrays.offsets(shingles.counts)[:-1]
    permuted = np.empty_like(shingles.hashes)
    hashes = np.zeros((banding.bands, len(starts)), np.uint64)
    for i, multiplier in enumerate(multipliers):
        min_hashes = np.minimum.reduceat(
            np.multiply(shingles.hashes, multiplier, out=permuted), starts
        )
        band = i // banding.rows
        hashes[band] = arrays.mix64(hashes[band] + min_hashes)
    return hashes.T.astype(np.int64)


def compute_jaccard_similarities(
    shingles: Shingles, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairwise Jaccard similarities between the full shingle sets of the `left` and `right` texts.

    Intersection sizes are computed by multiplying incidence matrices of the shingles found in more than one text.
    """
    num_texts = len(shingles.counts)
    codes = np.unique(shingles.hashes, return_inverse=True)[1]
    entries = np.sort(codes * num_texts + arrays.get_run_indices(shingles.counts))
    codes, text_indices = np.divmod(
        entries[np.diff(entries, prepend=-1) > 0], num_texts
    )
    set_sizes = np.bincount(text_indices)
    is_shared = np.bincount(codes) > 1
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]]
    text_indices = text_indices[is_shared[codes]]
    intersections = np.zeros((len(left), len(right)))
    for start in range(0, is_shared.sum(), _SHINGLES_PER_PRODUCT):
        chunk = slice(*np.searchsorted(columns, [start, start + _SHINGLES_PER_PRODUCT]))
        incidence = np.zeros((num_texts, _SHINGLES_PER_PRODUCT), np.float32)
        incidence[text_indices[chunk], columns[chunk] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections / (set_sizes[left, None] + set_sizes[right] - intersections)
