"""Vectorized word splitting and hashing that avoids creating a Python object per word."""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Sequence

import numpy as np

HASH_BASE = 0x9E3779B97F4A7C15
INVERSE_HASH_BASE = pow(HASH_BASE, -1, 1 << 64)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that each output bit depends on all 64 input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def expand(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the ranges ``[start, start + count)`` into arrays of range indices and values."""
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - np.cumsum(counts) + counts)[range_ids],
    )


class SpanHasher:
    """A 64-bit rolling hash over spans of a text. Equal spans have equal hashes across texts."""

    def __init__(self, codes: np.ndarray) -> None:
        weighted = self._powers(HASH_BASE, len(codes) + 1)
        weighted[1:] *= codes
        self._sums = np.cumsum(weighted, out=weighted)
        self._unshift = self._powers(INVERSE_HASH_BASE, len(codes) + 2)[1:]

    def __call__(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._unshift[starts])

    @staticmethod
    def _powers(base: int, count: int) -> np.ndarray:
        """Return the first ``count`` powers. An outer product is much faster than ``cumprod``."""
        block_size = math.isqrt(count) + 1
        low_powers = np.uint64(base) ** np.arange(block_size, dtype=np.uint64)
        return np.outer(low_powers**block_size, low_powers).ravel()[:count]


class Alphabet:
    """A character set defined by major Unicode categories, e.g. ``"LN"`` (letters and numbers)."""

    def __init__(self, categories: str) -> None:
        self._categories = categories
        self._members = np.zeros(0, bool)

    def contains(self, codes: np.ndarray) -> np.ndarray:
        uncached = range(len(self._members), int(codes.max(initial=0)) + 1)
        if uncached:
            mask = [
                unicodedata.category(chr(code))[0] in self._categories
                for code in uncached
            ]
            self._members = np.append(self._members, mask)
        return self._members.take(codes)


class Words:
    """Case-folded words (runs of ``alphabet`` characters), indexed across a batch of texts.

    Word ``i`` is ``joined[starts[i]:ends[i]]``. Text ``t`` contains the words in the range
    ``[firsts[t], firsts[t + 1])``. In ``joined``, every text has a newline on both sides.
    """

    def __init__(self, texts: Sequence[str], alphabet: Alphabet) -> None:
        casefolded = [text.casefold() for text in texts]
        self._texts, self._alphabet = texts, alphabet
        self.joined = "\n".join(["", *casefolded, ""])
        self.codes = code_points(self.joined)
        self.in_word = alphabet.contains(self.codes)
        self.starts, self.ends = _find_runs(self.in_word)
        self.text_starts = np.cumsum([0, *(len(text) + 1 for text in casefolded)])
        self.firsts = np.searchsorted(self.starts, self.text_starts)

    def hashes(self) -> np.ndarray:
        return SpanHasher(self.codes)(self.starts, self.ends)

    def strings(self, indices: np.ndarray | slice) -> list[str]:
        bounds = zip(
            self.starts[indices].tolist(), self.ends[indices].tolist(), strict=True
        )
        return [self.joined[start:end] for start, end in bounds]

    def of_text(self, text_index: int) -> slice:
        return slice(int(self.firsts[text_index]), int(self.firsts[text_index + 1]))

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.firsts, word_indices, side="right") - 1

    def offsets(self, text_index: int) -> tuple[list[int], list[int]]:
        """Return the start and end code point offsets of a text's words, before case folding."""
        starts, ends = _find_runs(
            self._alphabet.contains(code_points(self._texts[text_index]))
        )
        return starts.tolist(), ends.tolist()


def _find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[0::2], boundaries[1::2]
