"""A character-level BiLSTM-CRF sequence tagger implemented in NumPy.

Arrays are laid out as (position, direction, feature, window), so that one time step in both
directions is a single matrix product over all windows. Gates and cell states use clipping as their
activation, which is several times cheaper than ``tanh`` and bounds the state for any window length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tideline.llm.words import code_points, expand

OUTSIDE_TAG = 0
PADDING = "\n"
WINDOW_BATCH_SIZE = 512
DECODE_THRESHOLD = WINDOW_BATCH_SIZE // 4
# Symbol lookup table: case-insensitive ASCII, with one ID for all digits and one for non-ASCII.
SYMBOLS = np.frombuffer(
    bytes(range(129)).lower().translate(bytes.maketrans(b"123456789", b"0" * 9)),
    np.uint8,
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class Weights(NamedTuple):
    """``gates`` maps (embedding, hidden state, 1) to each direction's input, forget and output
    gates and cell candidate. ``transitions[a, b]`` is the score of tag ``b`` following ``a``.
    """

    embedding: np.ndarray
    gates: np.ndarray
    emission: np.ndarray
    transitions: np.ndarray


class LstmStep(NamedTuple):
    inputs: np.ndarray
    gates: np.ndarray
    cell: np.ndarray
    hidden: np.ndarray


def encode_symbols(text: str) -> np.ndarray:
    return SYMBOLS.take(code_points(text), mode="clip")


def lstm_steps(weights: Weights, symbols: np.ndarray) -> Iterator[LstmStep]:
    """Run the LSTM in both directions at once over ``symbols``, shaped (position, window).

    Buffers are reused between steps, so callers must copy any arrays they need to retain.
    """
    hidden_size = weights.emission.shape[2]
    batch_size = symbols.shape[1]
    dtype = weights.gates.dtype
    embeddings = weights.embedding.T.copy()
    symbols = np.ascontiguousarray(symbols)
    # A feature-major layout keeps each gate and state contiguous across both directions.
    inputs = np.ones((len(embeddings) + hidden_size + 1, 2, batch_size), dtype)
    gates = np.empty((4, hidden_size, 2, batch_size), dtype)
    cell, hidden, update = np.zeros((3, hidden_size, 2, batch_size), dtype)
    embedded = inputs[: len(embeddings)]
    recurrent = inputs[len(embeddings) : -1]
    input_gate, forget_gate, output_gate, candidate = gates
    all_gates = gates.reshape(4 * hidden_size, 2, batch_size).swapaxes(0, 1)
    step = LstmStep(
        *(np.moveaxis(array, -2, 0) for array in (inputs, gates, cell, hidden))
    )
    for step_symbols in np.stack([symbols, symbols[::-1]], axis=1):
        # All symbols are in range; "wrap" avoids the copy of ``out`` that the default mode makes.
        embeddings.take(step_symbols, axis=1, out=embedded, mode="wrap")
        recurrent[:] = hidden
        np.matmul(weights.gates, step.inputs, out=all_gates)
        gates.clip(0.0, 1.0, out=gates)
        np.subtract(candidate, 0.5, out=update)
        update *= input_gate
        cell *= forget_gate
        cell += update
        np.multiply(output_gate, cell.clip(-1.0, 1.0, out=cell), out=hidden)
        yield step


def emission_scores(weights: Weights, symbols: np.ndarray) -> np.ndarray:
    """Return emission scores with shape (position, tag, window)."""
    shape = len(symbols), len(weights.transitions), symbols.shape[1]
    scores = np.zeros(shape, weights.gates.dtype)
    for pos, step in enumerate(lstm_steps(weights, symbols)):
        forward, backward = weights.emission @ step.hidden
        scores[pos] += forward
        scores[-1 - pos] += backward
    return scores


def may_hold_span(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a mask of windows whose best path may contain a span, with no false negatives.

    A path outscores the all-outside path only if one of its spans does. The upper bound on that
    span's margin uses the best tag at each position and the best entry, inner and exit transitions.
    """
    inside = slice(OUTSIDE_TAG + 1, None)
    baseline = transitions[OUTSIDE_TAG, OUTSIDE_TAG]
    entry_score = transitions[OUTSIDE_TAG, inside].max() - baseline
    inner_score = transitions[inside, inside].max() - baseline
    exit_score = transitions[inside, OUTSIDE_TAG].max() - baseline
    margins = scores[:, inside].max(axis=1) - scores[:, OUTSIDE_TAG]
    margins[0] += entry_score
    for prev_margin, margin in pairwise(margins):
        margin += np.maximum(prev_margin + inner_score, entry_score)

    # Allow for floating-point error in the decoder's running totals, which can flip a near tie.
    max_total = len(scores) * (
        max(scores.max(), -scores.min()) + np.abs(transitions).max()
    )
    tolerance = 4 * len(scores) * max_total * np.finfo(scores.dtype).eps
    return np.maximum(margins.max(axis=0) + exit_score, margins[-1]) >= -tolerance


def best_tags(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the Viterbi path for each window, using the outside tag as the initial state."""
    trellis = np.empty_like(scores)
    trellis[0] = transitions[OUTSIDE_TAG, :, None] + scores[0]
    all_outside = trellis[0, OUTSIDE_TAG]
    for pos in range(1, len(scores)):
        path_scores = trellis[pos - 1, :, None] + transitions[..., None]
        trellis[pos] = path_scores.max(axis=0) + scores[pos]
        all_outside = (
            all_outside
            + transitions[OUTSIDE_TAG, OUTSIDE_TAG]
            + scores[pos, OUTSIDE_TAG]
        )

    # Backtrack only where the best path outscores the all-outside path.
    tagged = np.flatnonzero(trellis[-1].max(axis=0) > all_outside)
    tags = np.full((len(scores), scores.shape[2]), OUTSIDE_TAG, np.int8)
    next_transition = 0
    for pos in reversed(range(len(trellis))):
        tag_ids = (trellis[pos].take(tagged, axis=1) + next_transition).argmax(axis=0)
        tags[pos, tagged], next_transition = tag_ids, transitions[:, tag_ids]
    return tags


@dataclass(frozen=True)
class Tagger:
    """A span tagger in which tag ``i`` labels the characters of a ``kinds[i - 1]`` span."""

    kinds: tuple[str, ...]
    weights: Weights

    def proposals(
        self, texts: Sequence[str], window_size: int, overlap: int
    ) -> Iterator[tuple[int, Span, float]]:
        """Decode sliding windows over each text and yield (text index, span, evidence score).

        Adjacent windows share ``overlap`` characters, so a span may be proposed twice, or be
        truncated in one window and complete in the next.
        """
        if not self.kinds:
            return
        stride = window_size - overlap
        window_counts = np.array(
            [max(-((overlap - len(text)) // stride), 1) for text in texts]
        )
        padded_sizes = window_counts * stride + overlap
        joined = "".join(
            text.ljust(n, PADDING) for text, n in zip(texts, padded_sizes, strict=True)
        )
        windows = sliding_window_view(encode_symbols(joined), window_size)
        text_indices, window_indices = expand(
            np.zeros_like(window_counts), window_counts
        )
        starts = (np.cumsum(padded_sizes) - padded_sizes)[
            text_indices
        ] + window_indices * stride

        for batch, scores in self._candidates(windows, starts):
            tags = best_tags(scores, self.weights.transitions)
            for i in np.flatnonzero(tags.any(axis=0)):
                text_index = int(text_indices[batch[i]])
                offset = int(window_indices[batch[i]]) * stride
                for span, evidence in self._spans(tags[:, i], scores[:, :, i], offset):
                    yield text_index, span, evidence

    def _candidates(self, windows: np.ndarray, starts: np.ndarray) -> Iterator[tuple]:
        """Score all windows and yield the indices and scores of those that may contain a span.

        Decoding a few windows costs nearly as much as decoding many, so candidates are buffered
        across batches.
        """
        batches = np.array_split(
            np.arange(len(starts)), -(-len(starts) // WINDOW_BATCH_SIZE)
        )
        indices, buffered_scores = [], []
        for batch in batches:
            scores = emission_scores(self.weights, windows[starts[batch]].T)
            is_candidate = may_hold_span(scores, self.weights.transitions)
            scores = scores.compress(is_candidate, axis=2)
            indices.extend(batch[is_candidate])
            buffered_scores.append(scores)
            if indices and (len(indices) >= DECODE_THRESHOLD or batch is batches[-1]):
                scores = np.concatenate(buffered_scores, axis=2)
                buffered_scores = []
                yield indices, scores
                indices = []

    def _spans(
        self, tags: np.ndarray, scores: np.ndarray, offset: int
    ) -> Iterator[tuple]:
        boundaries = np.flatnonzero(
            np.diff(tags, prepend=OUTSIDE_TAG, append=OUTSIDE_TAG)
        ).tolist()
        for start, end in zip(boundaries, boundaries[1:], strict=False):
            if (tag := tags[start]) != OUTSIDE_TAG:
                margins = scores[start:end, tag] - scores[start:end, OUTSIDE_TAG]
                evidence = float(np.logaddexp(0, margins).sum())
                yield Span(self.kinds[tag - 1], offset + start, offset + end), evidence
