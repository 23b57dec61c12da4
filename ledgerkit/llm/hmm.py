"""The scaled forward-backward algorithm for hidden Markov models, vectorized over many sequences.

Sequences are split into segments that are processed in lockstep. The result is still exact: the segments of
a long sequence are first reduced to transfer matrices, whose products give the messages at every segment boundary.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from ledgerkit.llm.arrays import (
    lengths_to_offsets,
    positions_in_rows,
    count_active_sequences,
)

SEGMENT = 1024


class Hmm(NamedTuple):
    """The start, transition and emission parameters of an HMM, as probabilities or expected counts."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    def normalized(self, prior: float) -> "Hmm":
        """Normalize the counts to probabilities, adding `prior` to each as a pseudocount."""
        return Hmm(
            *(
                (counts + prior) / (counts + prior).sum(axis=-1, keepdims=True)
                for counts in self
            )
        )


class _Segments(NamedTuple):
    """A batch of segments, sorted by descending length."""

    sequence: np.ndarray
    is_first: np.ndarray
    # The symbols observed by the active segments at each time step.
    steps: list[np.ndarray]
    # Forward message: the distribution of each segment's first state given the preceding symbols.
    entry: np.ndarray
    # Backward message: the scaled likelihood of the symbols after each segment given the next state; zero if there are none.
    beyond: np.ndarray


def _steps(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> list[np.ndarray]:
    return [
        symbols.take(starts[:n] + step)
        for step, n in enumerate(count_active_sequences(lengths))
    ]


def _compute_transfer_matrices(
    model: Hmm, steps: list[np.ndarray], n_segments: int
) -> np.ndarray:
    """Compute matrices where `[j, i, s]` is proportional to P(segment `s`, next state `j` | first state `i`)."""
    n_states = len(model.start)
    transfers = np.repeat(
        np.eye(n_states, dtype=model.start.dtype)[:, :, None], n_segments, axis=2
    )
    active = transfers.copy()
    for symbols, next_symbols in pairwise([*steps, ()]):
        active *= (model.emission.take(symbols, axis=1) / active[:, 0].sum(axis=0))[
            :, None
        ]
        active = (model.transition.T @ active.reshape(n_states, -1)).reshape(
            active.shape
        )
        if (n := len(next_symbols)) < len(symbols):
            transfers[:, :, n : len(symbols)], active = (
                active[:, :, n:],
                active[:, :, :n].copy(),
            )
    return transfers


def _build_segments(
    model: Hmm, symbols: np.ndarray, offsets: np.ndarray, segment_size: int
) -> _Segments:
    counts = -(-np.diff(offsets) // segment_size)
    sequence_ids = np.repeat(np.arange(len(counts)), counts)
    positions = positions_in_rows(counts)
    starts = offsets[sequence_ids] + positions * segment_size
    lengths = np.minimum(segment_size, offsets[sequence_ids + 1] - starts)
    order = np.argsort(-lengths, kind="stable")

    split_ids = order[counts[sequence_ids[order]] > 1]
    matrices = _compute_transfer_matrices(
        model, _steps(symbols, starts[split_ids], lengths[split_ids]), len(split_ids)
    )
    transfers = dict(zip(split_ids, np.moveaxis(matrices, 2, 0), strict=True))
    forward = np.repeat(model.start[:, None], len(starts), axis=1)
    backward = np.zeros_like(forward)
    continuation_ids = np.flatnonzero(positions)
    for segment in continuation_ids:
        message = transfers[segment - 1] @ forward[:, segment - 1]
        forward[:, segment] = message / message.sum()
    for segment in continuation_ids[::-1]:
        message = transfers[segment].T @ (
            backward[:, segment] + (not backward[:, segment].any())
        )
        backward[:, segment - 1] = message / message.sum()
    steps = _steps(symbols, starts[order], lengths[order])
    return _Segments(
        sequence_ids[order],
        positions[order] == 0,
        steps,
        forward[:, order],
        backward[:, order],
    )


def _forward(
    model: Hmm, segments: _Segments
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each step's filtered state distribution and scale factor (the current symbol's conditional probability)."""
    predicted = segments.entry
    for symbols in segments.steps:
        belief = predicted[:, : len(symbols)] * model.emission.take(symbols, axis=1)
        scale = belief.sum(axis=0)
        belief *= 1 / scale
        yield belief, scale
        predicted = model.transition.T @ belief


def log10_likelihoods(
    model: Hmm, symbols: np.ndarray, offsets: np.ndarray, segment_size: int = SEGMENT
) -> np.ndarray:
    """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
    segments = _build_segments(model, symbols, offsets, segment_size)
    totals = np.zeros(len(segments.sequence))
    for _, scale in _forward(model, segments):
        totals[: len(scale)] += np.log10(scale)
    return np.bincount(segments.sequence, totals, len(offsets) - 1)


def expected_counts(
    model: Hmm, symbols: np.ndarray, offsets: np.ndarray, segment_size: int = SEGMENT
) -> Hmm:
    """Compute the expected start, transition and emission counts for the sequences (the Baum-Welch E-step)."""
    segments = _build_segments(model, symbols, offsets, segment_size)
    step_offsets = lengths_to_offsets([*map(len, segments.steps)])
    posteriors = np.empty((len(model.start), len(symbols)), model.start.dtype)
    for start, (belief, _) in zip(
        step_offsets, _forward(model, segments), strict=False
    ):
        posteriors[:, start : start + belief.shape[1]] = belief

    transition_weights = np.zeros_like(model.transition)
    messages = segments.beyond.copy(order="C")
    for start, step in zip(step_offsets[-2::-1], reversed(segments.steps), strict=True):
        belief = posteriors[:, start : start + len(step)]
        active_messages = messages[:, : len(step)]
        backward = model.transition @ active_messages
        backward[:, backward[0] == 0] = 1
        scaled_belief = belief * (1 / (belief * backward).sum(axis=0))
        transition_weights += scaled_belief @ active_messages.T
        np.multiply(scaled_belief, backward, out=belief)
        np.multiply(backward, model.emission.take(step, axis=1), out=active_messages)
        active_messages *= 1 / active_messages.sum(axis=0)

    ordered_symbols = np.concatenate(segments.steps).astype(np.intp)
    emission_counts = [
        np.bincount(ordered_symbols, weights, model.emission.shape[1])
        for weights in posteriors
    ]
    start_counts = posteriors[:, : len(segments.is_first)] @ segments.is_first
    return Hmm(
        start_counts, transition_weights * model.transition, np.array(emission_counts)
    )
