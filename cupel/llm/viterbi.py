"""Batched Viterbi decoding with a fixed penalty for switching labels."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from cupel.llm.words import prefix_sums


def decode_spans(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Find the labels that maximise the total score, minus ``penalty`` for each label switch.

    ``scores`` has a row per item and a column per label, and ``offsets`` delimits the sequences.
    Returns the start index and label of each same-label span, in order. Ties are broken by
    continuing the current span, then by the lowest label index.
    """
    path_scores = _compute_path_scores(scores, offsets, penalty)
    best_labels = path_scores.argmax(axis=0)
    # A label's best path opens a span at each sequence start and wherever switching scores higher.
    is_span_start = np.ones(path_scores.shape, bool)
    is_span_start[:, 1:] = (path_scores < path_scores.max(axis=0) - penalty)[:, :-1]
    seq_starts = offsets[:-1][np.diff(offsets) > 0]
    ends = offsets[1:][np.diff(offsets) > 0]
    is_span_start[:, seq_starts] = True
    flat_starts = np.flatnonzero(is_span_start)

    span_labels = np.full(len(scores), -1)
    while len(ends):
        labels = best_labels[ends - 1]
        row_offsets = labels * len(scores)
        starts = (
            flat_starts[np.searchsorted(flat_starts, row_offsets + ends) - 1]
            - row_offsets
        )
        span_labels[starts] = labels
        seq_starts, ends = seq_starts[starts > seq_starts], starts[starts > seq_starts]
    starts = np.flatnonzero(span_labels >= 0)
    return starts, span_labels[starts]


def _compute_path_scores(
    scores: np.ndarray, offsets: np.ndarray, penalty: float
) -> np.ndarray:
    """Run the forward pass, returning the score of the best path ending at each label and item.

    Sequences are processed in lockstep, longest first, so each step is vectorized over one slice.
    """
    lengths = np.diff(offsets)
    steps = np.arange(len(scores)) - np.repeat(offsets[:-1], lengths)
    step_bounds = prefix_sums(np.bincount(steps))
    packed_indices = step_bounds[steps] + np.repeat(
        np.argsort(np.argsort(-lengths)), lengths
    )
    path_scores = np.empty(scores.shape[::-1])
    path_scores[:, packed_indices] = scores.T
    for (prev_start, _), (start, end) in pairwise(pairwise(step_bounds.tolist())):
        prev_scores = path_scores[:, prev_start : prev_start + end - start]
        path_scores[:, start:end] += np.maximum(
            prev_scores, np.maximum.reduce(prev_scores) - penalty
        )
    return path_scores.take(packed_indices, axis=1)
