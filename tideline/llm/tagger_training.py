"""Train the tagger on labelled spans using CRF loss, backpropagation through time and Adam."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tideline.llm.tagger import (
    OUTSIDE_TAG,
    PADDING,
    SYMBOLS,
    Span,
    Tagger,
    Weights,
    lstm_steps,
    encode_symbols,
)

EXAMPLE_LENGTH = 80


class Example(NamedTuple):
    text: str
    spans: Sequence[Span]


def train_tagger(
    examples: Sequence[Example],
    hidden_size: int = 8,
    embedding_dim: int = 7,
    steps: int = 300,
    batch_size: int = 32,
    learning_rate: float = 0.03,
    seed: int = 0,
) -> Tagger:
    """Train a tagger for the span kinds in ``examples``. Deterministic for a given seed.

    Long texts are split into chunks of ``EXAMPLE_LENGTH`` characters. If no example has a span,
    training is skipped and the returned tagger proposes no spans.
    """
    kinds = tuple(sorted({span.kind for example in examples for span in example.spans}))
    rng = np.random.default_rng(seed)
    weights = initialize_weights(rng, embedding_dim, hidden_size, len(kinds) + 1)
    if not kinds:
        return Tagger(kinds, weights)

    symbols, tags = np.concatenate(
        [_encode_example(example, kinds) for example in examples], axis=1
    )
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_indices = rng.integers(len(symbols), size=batch_size)
        _, grads = loss_and_gradients(
            weights, symbols[batch_indices].T, tags[batch_indices].T
        )
        norm = max(1.0, np.sqrt(sum((grad**2).sum() for grad in grads)))
        step_size = learning_rate * min(1, 3 * (1 - (step - 1) / steps))
        step_size *= np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        for param, grad, m, v in zip(
            weights, grads, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad / norm - m)
            v += 0.01 * ((grad / norm) ** 2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
    return Tagger(kinds, weights)


def initialize_weights(
    rng: np.random.Generator, embedding_dim: int, hidden_size: int, num_tags: int
) -> Weights:
    """Initialize weights with gates about half open, a high forget bias and favoured self-transitions."""
    gates = rng.normal(0, 0.15, (2, 4, hidden_size, embedding_dim + hidden_size + 1))
    gates[..., -1] = np.array([0.5, 0.8, 0.7, 0.5])[:, None]
    params = (
        rng.normal(0, 0.3, (len(SYMBOLS), embedding_dim)),
        gates.reshape(2, 4 * hidden_size, -1),
        rng.normal(0, 1.0, (2, num_tags, hidden_size)),
        2 * np.eye(num_tags) - 2,
    )
    return Weights(*(param.astype(np.float32) for param in params))


def loss_and_gradients(
    weights: Weights, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Weights]:
    """Return the negative log-likelihood and gradients for ``tags``, shaped (position, window)."""
    steps = [[array.copy() for array in step] for step in lstm_steps(weights, symbols)]
    inputs, gates, cells, hiddens = map(np.stack, zip(*steps, strict=True))
    emissions = weights.emission @ hiddens
    loss, d_scores, d_transitions = _crf_loss_and_gradients(
        emissions[:, 0] + emissions[::-1, 1], weights.transitions, tags
    )
    d_emissions = np.stack([d_scores, d_scores[::-1]], axis=1).astype(gates.dtype)

    # Each gate's local derivative is the value it multiplies, or zero where the gate is clipped.
    prev_cells = np.concatenate([np.zeros_like(cells[:1]), cells[:-1]])
    d_gates = np.stack(
        [gates[:, :, 3] - 0.5, prev_cells, cells, gates[:, :, 0]], axis=2
    )
    d_gates *= (gates > 0) & (gates < 1)
    flat_d_gates = d_gates.reshape(len(gates), 2, -1, gates.shape[-1])
    unclipped = np.abs(cells) < 1
    d_hiddens = weights.emission.mT @ d_emissions

    embedding_dim = weights.embedding.shape[1]
    recurrent = np.ascontiguousarray(weights.gates[:, :, embedding_dim:-1].mT)
    d_hidden = d_cell = 0
    for pos in reversed(range(len(gates))):
        d_hidden = d_hidden + d_hiddens[pos]
        d_cell = (d_cell + d_hidden * gates[pos, :, 2]) * unclipped[pos]
        d_gates[pos] *= np.stack([d_cell, d_cell, d_hidden, d_cell], axis=1)
        d_hidden = recurrent @ flat_d_gates[pos]
        d_cell = d_cell * gates[pos, :, 1]

    input_ids = np.stack([symbols, symbols[::-1]], axis=1).ravel()
    d_embedded = weights.gates[:, :, :embedding_dim].mT @ flat_d_gates
    d_embedding = [
        np.bincount(input_ids, d_embedded[:, :, i].ravel(), len(SYMBOLS))
        for i in range(embedding_dim)
    ]
    d_gate_weights = (flat_d_gates @ inputs.mT).sum(axis=0)
    d_emission_weights = (d_emissions @ hiddens.mT).sum(axis=0)
    return loss, Weights(
        np.transpose(d_embedding), d_gate_weights, d_emission_weights, d_transitions
    )


def _crf_loss_and_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple:
    """Compute the CRF loss and gradients using forward-backward with per-position scaling."""
    max_scores = scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores - max_scores, dtype=np.float64)
    exp_transitions = np.exp(transitions, dtype=np.float64)
    alpha = np.zeros((len(exp_scores) + 1, *exp_scores.shape[1:]))
    beta = np.ones_like(exp_scores)
    alpha[0, OUTSIDE_TAG] = 1
    scales = np.empty(max_scores.shape)
    for pos in range(len(exp_scores)):
        unscaled_alpha = (exp_transitions.T @ alpha[pos]) * exp_scores[pos]
        scales[pos] = unscaled_alpha.sum(axis=0)
        alpha[pos + 1] = unscaled_alpha / scales[pos]
    exp_scores /= scales
    for pos in range(len(exp_scores) - 1, 0, -1):
        beta[pos - 1] = exp_transitions @ (exp_scores[pos] * beta[pos])

    one_hot = np.concatenate([alpha[:1], np.eye(len(exp_transitions))[tags].mT])
    true_counts = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    expected_counts = exp_transitions * (alpha[:-1] @ (exp_scores * beta).mT).sum(
        axis=0
    )
    true_score = (scores * one_hot[1:]).sum() + (transitions * true_counts).sum()
    loss = np.log(scales).sum() + max_scores.sum() - true_score
    return float(loss), alpha[1:] * beta - one_hot[1:], expected_counts - true_counts


def _encode_example(example: Example, kinds: tuple[str, ...]) -> np.ndarray:
    """Encode an example as stacked symbols and tags with shape (2, chunk, position)."""
    num_chunks = max(-(-len(example.text) // EXAMPLE_LENGTH), 1)
    symbols = encode_symbols(example.text.ljust(num_chunks * EXAMPLE_LENGTH, PADDING))
    tags = np.full_like(symbols, OUTSIDE_TAG)
    for span in example.spans:
        tags[span.start : span.end] = kinds.index(span.kind) + 1
    return np.stack([symbols, tags]).reshape(2, num_chunks, EXAMPLE_LENGTH)
