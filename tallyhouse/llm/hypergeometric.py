"""Exact random sampling without replacement, for populations of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def sample_hypergeometric(
    counts: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw `sample_size` items from a population with per-category `counts` and return the number drawn from each.

    NumPy's multivariate hypergeometric sampler is limited to a billion items. This one starts with a Bernoulli
    sample, then randomly adds or removes items until the size is exact. Every step treats all items equally, so
    all subsets of that size are equally likely. Each iteration reduces the size error to about its square root.
    """
    sampled = np.zeros_like(counts)
    while deficit := sample_size - sampled.sum():
        pool = counts - sampled if deficit > 0 else sampled
        sampled += np.sign(deficit) * rng.binomial(pool, abs(deficit) / pool.sum())
    return sampled


def sample_contingency_table(
    row_sums: np.ndarray, column_sums: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sample how many items each source (row) sends to each destination (column) under a uniform permutation.

    Yields the column indices and counts of the nonzero cells, row by row. Rows are bisected recursively, and each
    half keeps only its nonzero columns, so the cost scales with the number of nonzero cells.
    """

    def split(
        rows: np.ndarray, columns: np.ndarray, counts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        columns = columns[counts > 0]
        counts = counts[counts > 0]
        if len(rows) == 1:
            yield columns, counts
            return
        upper, lower = np.array_split(rows, 2)
        upper_counts = sample_hypergeometric(counts, upper.sum(), rng)
        yield from split(upper, columns, upper_counts)
        yield from split(lower, columns, counts - upper_counts)

    if row_sums.sum() != column_sums.sum():
        raise ValueError(
            f"{row_sums.sum()} items are sent, but {column_sums.sum()} are to be received"
        )
    if len(row_sums):
        yield from split(row_sums, np.arange(len(column_sums)), column_sums)
