"""A character-level BiLSTM-CRF tagger, with training and inference in NumPy.

Tags follow the BIO scheme: 0 is outside, `2k + 1` begins a span of type `k`, and `2k + 2` continues it. The sigmoid
is computed as `(1 + tanh) / 2`, so a single call activates all gates. The batch dimension is the last array axis.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from ledgerkit.llm.arrays import count_active_sequences

OUTSIDE_TAG = 0
# Each Latin-1 character has its own embedding. Other characters share one per UTF-8 lead byte, a proxy for script.
_VOCAB_SIZE = 256 + 64
# Embeddings within each group share an initial value and diverge only as the training labels require.
_EMBEDDING_INIT_GROUPS = (
    range(_VOCAB_SIZE),
    *map(
        str.encode,
        (
            string.ascii_uppercase,
            string.digits,
            string.whitespace,
            string.punctuation,
            *" @.-+()_,:/",
        ),
    ),
)
_EMBEDDING_DIM = 11
_HIDDEN_DIM = 16
# Keep gates above zero so that cell states do not decay into subnormal floats, which are very slow to compute with.
_LEAK = 2.0**-22
# Keep gates below one so that cell states on long windows do not grow to values never seen on short training examples.
_WIDEST = 0.95
# Fractions of training at which all examples are decoded. The mispredicted ones then fill part of each batch.
_HARD_MINING_SCHEDULE = (0.4, 0.6, 0.8)
_HARD_EXAMPLE_FRACTION = 0.25
_LEARNING_RATE = 0.015
_MARGIN = 1.0
_WEIGHT_DECAY = 0.1
_DECODE_BATCH_SIZE = 1024


class Tagger(NamedTuple):
    """Model weights. A leading axis of size two indexes the forward and backward directions."""

    embedding: np.ndarray
    # Maps the hidden state, embedding and bias term to the input, forget and output gates and the cell candidate.
    gates: np.ndarray
    output: np.ndarray
    # `[a, b]` scores the transition from tag `a` to tag `b`. Sequences have an implicit outside tag at both ends.
    transition: np.ndarray


def encode_symbols(utf8: np.ndarray) -> np.ndarray:
    """Return the embedding index of each code point in an array of UTF-8 bytes."""
    is_char_start = utf8 & 0xC0 != 0x80
    symbols = utf8.astype(np.uint16)
    lead_indices = np.flatnonzero(utf8 >= 0xC0)
    lead = symbols[lead_indices]
    symbols[lead_indices] = np.where(
        lead < 0xC4, (lead & 3) << 6 | utf8[lead_indices + 1] & 0x3F, lead + 64
    )
    return symbols[is_char_start]


def _lstm_step(
    weights: np.ndarray,
    inputs: np.ndarray,
    gates: np.ndarray,
    cell: np.ndarray,
    hidden: np.ndarray,
) -> None:
    """Run one LSTM step, updating the activated `gates`, `cell` and `hidden` state in place without allocating."""
    np.tanh(np.matmul(weights, inputs, out=gates), out=gates)
    sigmoid_gates = gates[..., : 3 * _HIDDEN_DIM, :]
    sigmoid_gates += 1 + _LEAK
    sigmoid_gates *= _WIDEST / 2
    in_gate, forget_gate, out_gate, candidate = (
        gates[..., n * _HIDDEN_DIM : (n + 1) * _HIDDEN_DIM, :] for n in range(4)
    )
    cell *= forget_gate
    cell += np.multiply(in_gate, candidate, out=hidden)
    np.multiply(np.tanh(cell, out=hidden), out_gate, out=hidden)


def _crf_gradients(
    scores: np.ndarray, transition: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log-likelihood of `tags`, computed as expected minus observed counts."""
    emissions = np.exp(scores - scores.max(axis=1, keepdims=True), dtype=np.float64)
    exp_trans = np.exp(transition)
    outside = np.zeros_like(emissions[0])
    outside[OUTSIDE_TAG] = 1
    alphas = [outside]
    for emission in emissions:
        alpha = exp_trans.T @ alphas[-1] * emission
        alphas.append(alpha / alpha.sum(axis=0))

    marginals = np.empty((len(alphas), *outside.shape), scores.dtype)
    expected = 0
    next_message = outside
    for step in reversed(range(len(alphas))):
        beta = exp_trans @ next_message
        scaled_alpha = alphas[step] / (alphas[step] * beta).sum(axis=0)
        marginals[step], expected = (
            scaled_alpha * beta,
            expected + scaled_alpha @ next_message.T,
        )
        next_message = beta * emissions[step - 1]
        next_message /= next_message.sum(axis=0)
    padded = np.pad(tags, ((1, 1), (0, 0)))
    n_tags = len(transition)
    observed = np.bincount(
        (padded[:-1] * n_tags + padded[1:]).ravel(), minlength=n_tags**2
    ).reshape(n_tags, n_tags)
    return (
        marginals[1:] - (tags[:, None] == np.arange(n_tags)[:, None]),
        expected * exp_trans - observed,
    )


def compute_gradients(
    model: Tagger, symbols: np.ndarray, tags: np.ndarray, margin: float = 0.0
) -> Tagger:
    """Compute loss gradients by backpropagation through time. Each column of `symbols` is one sequence.

    `margin` is added to the score of every incorrect tag. Without it, the cost of opening a span masks a slight bias
    towards span tags on short examples, and that bias accumulates over a long window.
    """
    length, batch_size = symbols.shape
    input_ids = np.stack([symbols, symbols[::-1]], axis=1)
    inputs = np.ones(
        (length + 1, 2, model.gates.shape[2], batch_size), model.gates.dtype
    )
    inputs[0, :, :_HIDDEN_DIM] = 0
    inputs[:-1, :, _HIDDEN_DIM:-1] = np.moveaxis(model.embedding[:, input_ids], 0, 2)
    cells = np.zeros((length + 1, 2, _HIDDEN_DIM, batch_size), inputs.dtype)
    gates = np.empty((length, 2, 4 * _HIDDEN_DIM, batch_size), inputs.dtype)
    for step in range(length):
        cells[step + 1] = cells[step]
        _lstm_step(
            model.gates,
            inputs[step],
            gates[step],
            cells[step + 1],
            inputs[step + 1, :, :_HIDDEN_DIM],
        )
    hidden = inputs[1:, :, :_HIDDEN_DIM]
    direction_scores = model.output @ hidden
    scores = direction_scores[:, 0] + direction_scores[::-1, 1]
    scores += margin * (tags[:, None] != np.arange(len(model.transition))[:, None])
    d_scores, d_transition = _crf_gradients(scores, model.transition, tags)
    d_scores = np.stack([d_scores, d_scores[::-1]], axis=1)

    in_gate, forget_gate, out_gate, candidate = np.split(gates, 4, axis=2)
    tanh_cells = np.tanh(cells[1:])
    dh_dc = out_gate * (1 - tanh_cells**2)
    derivatives = [
        2 * gate * (1 - gate / _WIDEST) for gate in (in_gate, forget_gate, out_gate)
    ] + [1 - candidate**2]
    d_gates = np.concatenate(
        [*map(np.multiply, derivatives, (candidate, cells[:-1], tanh_cells, in_gate))],
        axis=2,
    )
    d_lstm_output = model.output.mT @ d_scores
    d_inputs = np.zeros_like(inputs)
    d_cell = 0
    for step in reversed(range(length)):
        d_hidden = d_lstm_output[step] + d_inputs[step + 1, :, :_HIDDEN_DIM]
        d_cell = d_cell + d_hidden * dh_dc[step]
        d_gates[step] *= np.concatenate([d_cell, d_cell, d_hidden, d_cell], axis=1)
        d_inputs[step], d_cell = (
            model.gates.mT @ d_gates[step],
            d_cell * forget_gate[step],
        )
    d_features = np.moveaxis(d_inputs[:-1, :, _HIDDEN_DIM:-1], 2, 0)
    d_embedding = np.array(
        [
            np.bincount(input_ids.ravel(), x.ravel(), model.embedding.shape[1])
            for x in d_features
        ]
    )
    return Tagger(
        d_embedding,
        (d_gates @ inputs[:-1].mT).sum(axis=0),
        (d_scores @ hidden.mT).sum(axis=0),
        d_transition,
    )


def init_tagger(n_span_types: int, rng: np.random.Generator) -> Tagger:
    """Initialize a tagger with random weights and a positive forget-gate bias."""
    n_tags = 2 * n_span_types + 1
    gates = rng.normal(0, 0.2, (2, 4 * _HIDDEN_DIM, _HIDDEN_DIM + _EMBEDDING_DIM + 1))
    gates[:, _HIDDEN_DIM : 2 * _HIDDEN_DIM, -1] = 1
    embedding = np.zeros((_EMBEDDING_DIM, _VOCAB_SIZE))
    for group in _EMBEDDING_INIT_GROUPS:
        embedding[:, list(group)] = rng.normal(0, 1, (_EMBEDDING_DIM, 1))
    weights = (
        embedding,
        gates,
        rng.normal(0, 0.4, (2, n_tags, _HIDDEN_DIM)),
        np.zeros((n_tags, n_tags)),
    )
    model = Tagger(*(x.astype(np.float32) for x in weights))
    for inside_tag in range(2, n_tags, 2):
        model.transition[:, inside_tag] = -20
        model.transition[inside_tag - 1 : inside_tag + 1, inside_tag] = 0
    return model


def find_hard_examples(
    model: Tagger, symbols: np.ndarray, tags: np.ndarray
) -> np.ndarray:
    """Return the column indices of `symbols` whose predictions differ from `tags` (hard negatives and missed spans)."""
    length = len(symbols)
    predictions = np.zeros_like(tags)
    for offset in range(0, symbols.shape[1], _DECODE_BATCH_SIZE):
        batch = symbols[:, offset : offset + _DECODE_BATCH_SIZE].T.ravel()
        starts = np.arange(0, len(batch), length)
        for column, predicted_tags in decode(
            model, batch, starts, np.full(len(starts), length)
        ).items():
            predictions[:, offset + column] = predicted_tags
    return np.flatnonzero((predictions != tags).any(axis=0))


def fit(
    symbols: np.ndarray,
    tags: np.ndarray,
    n_span_types: int,
    n_steps: int,
    batch_size: int = 32,
) -> Tagger:
    """Train a tagger with Adam. Each column of `symbols` is one sequence. Training is deterministic."""
    rng = np.random.default_rng(0)
    model = init_tagger(n_span_types, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in range(2)
    )
    hard_indices = np.arange(0)
    mining_steps = {round(fraction * n_steps) for fraction in _HARD_MINING_SCHEDULE}
    for step in range(1, n_steps + 1):
        if step in mining_steps:
            hard_indices = find_hard_examples(model, symbols, tags)
        hard_sample = rng.choice(
            hard_indices,
            min(len(hard_indices), round(_HARD_EXAMPLE_FRACTION * batch_size)),
        )
        batch_indices = np.append(
            hard_sample,
            rng.integers(symbols.shape[1], size=batch_size - len(hard_sample)),
        )
        grads = compute_gradients(
            model, symbols[:, batch_indices], tags[:, batch_indices], _MARGIN
        )
        norm = max(batch_size, np.sqrt(sum((grad**2).sum() for grad in grads)))
        step_size = (
            _LEARNING_RATE
            * min(1, 2 - 2 * step / n_steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            model, grads, first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (grad / norm - first_moment)
            second_moment += 0.01 * ((grad / norm) ** 2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
        model.gates[...] *= 1 - step_size * _WEIGHT_DECAY
    return model


def _resize_array(array: np.ndarray, width: int) -> np.ndarray:
    resized = np.zeros((len(array), width), array.dtype)
    resized[:, : array.shape[1]] = array[:, :width]
    return resized


def _direction_scores(
    model: Tagger, direction: int, timesteps: list[np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield one direction's emission scores at each timestep. Windows that start later begin with a zero state."""
    inputs, cell = (
        np.zeros((n_rows, 0), model.gates.dtype)
        for n_rows in (model.gates.shape[2], _HIDDEN_DIM)
    )
    for symbols in timesteps:
        if len(symbols) != cell.shape[1]:
            inputs, cell = (
                _resize_array(array, len(symbols)) for array in (inputs, cell)
            )
            inputs[-1], gates = 1, np.empty((4 * _HIDDEN_DIM, len(symbols)), cell.dtype)
        model.embedding.take(symbols, axis=1, out=inputs[_HIDDEN_DIM:-1], mode="wrap")
        _lstm_step(model.gates[direction], inputs, gates, cell, inputs[:_HIDDEN_DIM])
        yield model.output[direction] @ inputs[:_HIDDEN_DIM]


def _viterbi(
    step_scores: list[np.ndarray], transition: np.ndarray, n_windows: int
) -> np.ndarray:
    """Return the highest-scoring tag paths, indexed by timestep and window.

    Overwrites `step_scores` in place with the score of the best remaining path from each tag.
    """
    suffix_scores = np.repeat(transition[:, OUTSIDE_TAG, None], n_windows, axis=1)
    for scores in reversed(step_scores):
        scores += suffix_scores[:, : scores.shape[1]]
        scores -= scores[OUTSIDE_TAG].copy()
        np.max(
            scores[:, None] + transition.T[:, :, None],
            axis=0,
            out=suffix_scores[:, : scores.shape[1]],
        )
    tags = np.zeros((len(step_scores) + 1, n_windows), np.uint8)
    for step, scores in enumerate(step_scores):
        n = scores.shape[1]
        tags[step + 1, :n] = (transition[tags[step, :n]] + scores.T).argmax(axis=1)
    return tags[1:]


def decode(
    model: Tagger, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> dict[int, np.ndarray]:
    """Viterbi-decode the windows of `symbols` defined by `starts` and `lengths`.

    Returns tags keyed by window index, omitting windows that contain no span.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    timesteps = [
        symbols[starts[:n] + step]
        for step, n in enumerate(count_active_sequences(lengths))
    ]
    # Upper bound on what the transitions into and out of a tag can gain over staying outside. If no tag outscores the
    # outside tag even with this bonus, the best path is all outside tags and the Viterbi search can be skipped.
    gains = model.transition - model.transition[OUTSIDE_TAG, OUTSIDE_TAG]
    bonus = (gains.max(axis=0) + np.maximum(gains[:, OUTSIDE_TAG], 0))[1:, None]
    all_scores = list(_direction_scores(model, 0, timesteps))
    needs_search = np.zeros(len(order), bool)
    for scores, backward in zip(
        all_scores[::-1], _direction_scores(model, 1, timesteps[::-1]), strict=True
    ):
        scores += backward
        needs_search[: scores.shape[1]] |= (scores[1:] + bonus).max(axis=0) > scores[
            OUTSIDE_TAG
        ]

    candidates = np.flatnonzero(needs_search)
    scores = [
        all_scores[step].take(candidates[:n], axis=1)
        for step, n in enumerate(count_active_sequences(lengths[candidates]))
    ]
    paths = zip(
        candidates, _viterbi(scores, model.transition, len(candidates)).T, strict=True
    )
    return {
        order[window]: tags[: lengths[window]] for window, tags in paths if tags.any()
    }
