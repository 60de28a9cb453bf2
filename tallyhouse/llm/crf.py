"""Batched forward-backward inference for linear-chain conditional random fields."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tallyhouse.llm import arrays


class Posterior(NamedTuple):
    """Marginal label probabilities at each position, and expected transition counts."""

    labels: np.ndarray
    transitions: np.ndarray


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> Posterior:
    """Compute the posterior for sequences of the given `lengths`, stored as consecutive rows of `scores`.

    The weight of a label sequence is the exponential of its summed emission and transition scores. Rows are packed
    by position, longest sequence first, so each step of the recursion handles all active sequences in one slice.
    """
    positions = arrays.concat_ranges(0, lengths)
    batch_sizes = np.bincount(positions)
    starts = arrays.offsets(batch_sizes).astype(np.int64)
    packed_indices = starts[positions] + np.repeat(
        np.argsort(np.argsort(-lengths)), lengths
    )
    steps = [
        (slice(prev_start, prev_start + count), slice(start, start + count))
        for (prev_start, start), count in zip(
            pairwise(starts.tolist()), batch_sizes[1:].tolist()
        )
    ]
    weights = np.empty_like(scores)
    transition_weights = np.exp(transitions)
    ones = np.ones((scores.shape[1], 1))
    weights[packed_indices] = np.exp(scores - scores.max(axis=1, keepdims=True))

    forward = weights / (weights @ ones)
    for previous, current in steps:
        unnormalized = forward[previous] @ transition_weights * weights[current]
        np.divide(unnormalized, unnormalized @ ones, out=forward[current])

    # The backward pass works in place: `weights` is scaled by the backward messages and `forward` becomes the posterior.
    expected_counts = np.zeros_like(transition_weights)
    for previous, current in reversed(steps):
        backward = weights[current] @ transition_weights.T
        scaled_forward = forward[previous] / (forward[previous] * backward @ ones)
        expected_counts += scaled_forward.T @ weights[current]
        np.multiply(scaled_forward, backward, out=forward[previous])
        weights[previous] *= backward / (backward @ ones)
    return Posterior(forward[packed_indices], expected_counts * transition_weights)


def label_probabilities(
    scores: np.ndarray,
    lengths: np.ndarray,
    transitions: np.ndarray,
    chunk_size: int = 1024,
) -> np.ndarray:
    """Compute the `labels` of `forward_backward` in a number of steps nearly independent of sequence length.

    Long sequences are split into chunks that are processed as one batch. The exact messages that each chunk would
    receive from the rest of its sequence are added to the scores at its first and last positions.
    """
    chunk_counts = -(-lengths // chunk_size)
    chunk_offsets = arrays.concat_ranges(0, chunk_counts) * chunk_size
    starts = np.repeat(arrays.offsets(lengths)[:-1], chunk_counts) + chunk_offsets
    remaining = np.repeat(lengths, chunk_counts) - chunk_offsets
    sizes = np.minimum(remaining, chunk_size)
    split_chunks = np.flatnonzero(chunk_offsets + remaining > chunk_size)
    transition_weights = np.exp(transitions)
    adjusted_scores = scores.copy()
    transfers = dict(
        zip(
            split_chunks,
            _compute_transfer_matrices(
                scores, starts[split_chunks], sizes[split_chunks], transition_weights
            ),
        )
    )
    message = uniform = np.ones(len(transition_weights))
    for chunk in split_chunks:
        message = (
            message / message.sum() @ transfers[chunk - 1] @ transition_weights
            if chunk_offsets[chunk]
            else uniform
        )
        adjusted_scores[starts[chunk]] += np.log(message)
    for chunk in split_chunks[::-1]:
        message = (
            transition_weights @ transfers[chunk + 1] @ message / message.sum()
            if remaining[chunk] > chunk_size
            else uniform
        )
        adjusted_scores[starts[chunk] + sizes[chunk] - 1] += np.log(message)
    return forward_backward(adjusted_scores, sizes, transitions).labels


def _compute_transfer_matrices(
    scores: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    transition_weights: np.ndarray,
) -> np.ndarray:
    """Return the normalized weight of each chunk's label sequences, indexed by first and last label."""
    transfers = np.tile(np.eye(len(transition_weights)), (len(starts), 1, 1))
    for position in range(sizes.max(initial=0)):
        active = sizes > position
        step_scores = scores[starts[active] + position, None, :]
        unnormalized = (
            np.tensordot(transfers[active], transition_weights, 1)
            if position
            else transfers
        )
        unnormalized = unnormalized * np.exp(
            step_scores - step_scores.max(axis=2, keepdims=True)
        )
        transfers[active] = unnormalized / unnormalized.sum(axis=(1, 2), keepdims=True)
    return transfers
