"""License detection: find candidates by winnowing fingerprints and score them by banded alignment.

Matching is case-insensitive and uses only letters and digits, so line breaks, comment markers and
punctuation inside a license are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tideline.llm.alignment import align
from tideline.llm.license_templates import TEMPLATES, LicenseTemplate
from tideline.llm.texts import map_texts
from tideline.llm.words import Alphabet, SpanHasher, Words, expand

GRAM_CHARACTERS, WINDOW_GRAMS = 10, 6
BAND_WORDS = 16
MIN_CANDIDATE_FRACTION = 0.25
SLICE_BYTES = 128 << 10
MATCHES_SCHEMA = (
    "matches array<struct<license string, start long, end long, coverage double>>"
)


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return one row per document with ``keep`` and its non-overlapping ``matches`` in text order.

    A match has the ``license``, its ``start`` and ``end`` (code points, end exclusive) and its
    ``coverage``: the fraction of the template's words that align. Overlaps are resolved by most
    aligned words, then highest coverage, then template order.

    Null and empty texts have no matches, and long texts are never truncated. Rows are scanned
    independently without a shuffle, so duplicate rows and null ids are preserved, and empty input
    returns no rows. ``matches`` replaces a ``keep`` column of the same name.
    """
    index = LicenseIndex(templates, min_coverage)
    return map_texts(docs, index.scan, MATCHES_SCHEMA, text, keep, SLICE_BYTES)


def winnow(words: Words, gram: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return winnowing fingerprints and the word index at which each is first selected.

    A fingerprint is the minimum hash in a sliding ``window`` of character n-grams. Two texts that
    share ``gram + window - 1`` consecutive characters share at least one fingerprint.
    """
    span = gram + window - 1
    codes = words.codes[words.in_word]
    if len(codes) < span:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    min_hashes = SpanHasher(codes)(slice(0, len(codes) - gram + 1), slice(gram, None))
    width = 1
    while width < window:
        step = min(width, window - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step

    lengths = words.ends - words.starts
    text_boundaries = np.append(0, np.cumsum(lengths))[words.firsts]
    cross_text_idx = (text_boundaries[:, None] - np.arange(1, span)).ravel()
    min_hashes[
        cross_text_idx[(cross_text_idx >= 0) & (cross_text_idx < len(min_hashes))]
    ] = 0
    selected = np.flatnonzero(
        (np.diff(min_hashes, prepend=np.uint64(0)) != 0) & (min_hashes != 0)
    )
    return min_hashes[selected], np.repeat(np.arange(len(lengths)), lengths)[selected]


class Match(NamedTuple):
    aligned: int
    coverage: float
    template: int
    first: int
    last: int


class LicenseIndex:
    """An inverted index from fingerprints to the templates and word positions where they occur."""

    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float
    ) -> None:
        self._templates = list(templates)
        self._min_coverage = min_coverage
        self._alphabet = Alphabet("LMN")
        self._words = [self._split(template.text) for template in templates]
        self._required = [
            [" ".join(self._split(p)) for p in t.required] for t in templates
        ]
        if not templates or not all(self._words):
            raise ValueError("there must be templates, and each must have a word")

        # Cap the n-gram and window sizes so the shortest template still fills one window.
        min_length = min(sum(map(len, words)) for words in self._words)
        ngram_size = min(GRAM_CHARACTERS, min_length)
        self._sizes = ngram_size, min(WINDOW_GRAMS, min_length - ngram_size + 1)

        words = Words([template.text for template in templates], self._alphabet)
        fingerprints, positions = winnow(words, *self._sizes)
        order = np.argsort(fingerprints, kind="stable")
        self._owners = words.text_of(positions[order])
        self._places = positions[order] - words.firsts[self._owners]
        self._needed = MIN_CANDIDATE_FRACTION * np.bincount(self._owners)
        keys, self._firsts, self._counts = np.unique(
            fingerprints[order], return_index=True, return_counts=True
        )
        self._keys = pd.Index(keys)

    def scan(self, texts: pa.Array) -> list[list[list[tuple]]]:
        words = Words(texts.to_pylist(), self._alphabet)
        matches = defaultdict(list)
        for text_idx, template_idx, min_diag, max_diag in self._candidates(words):
            matches[text_idx].extend(
                self._aligned(words, text_idx, template_idx, min_diag, max_diag)
            )
        return [
            [
                self._chosen(words, text_idx, matches.get(text_idx))
                for text_idx in range(len(texts))
            ]
        ]

    def _candidates(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Yield the text index, template index and diagonal range where enough fingerprints hit."""
        fingerprints, positions = winnow(words, *self._sizes)
        key_idx = self._keys.get_indexer(fingerprints)
        hit_idx, entry_idx = expand(
            self._firsts[key_idx[key_idx >= 0]], self._counts[key_idx[key_idx >= 0]]
        )
        positions = positions[key_idx >= 0][hit_idx]
        templates = self._owners[entry_idx]
        text_indices = words.text_of(positions)
        diagonals = positions - self._places[entry_idx]
        hits = np.c_[text_indices, templates, diagonals][
            np.lexsort([diagonals, templates, text_indices])
        ]

        deltas = np.diff(hits, axis=0, prepend=-1)
        run_starts = np.flatnonzero(
            deltas[:, :2].any(axis=1) | (deltas[:, 2] > BAND_WORDS)
        )
        counts = np.diff(run_starts, append=len(hits))
        is_candidate = counts >= self._needed[hits[run_starts, 1]]
        for start, count in zip(
            run_starts[is_candidate], counts[is_candidate], strict=True
        ):
            text_idx, template_idx, min_diag = hits[start].tolist()
            max_diag = int(hits[start + count - 1, 2])
            for low in range(min_diag, max_diag + 1, 2 * BAND_WORDS):
                yield text_idx, template_idx, low, min(
                    low + 2 * BAND_WORDS - 1, max_diag
                )

    def _aligned(
        self,
        words: Words,
        text_idx: int,
        template_idx: int,
        min_diag: int,
        max_diag: int,
    ) -> Iterator[Match]:
        """Yield each valid alignment near the diagonal range, masking its words before the next."""
        template_words = self._words[template_idx]
        bounds = words.of_text(text_idx)
        band = min(BAND_WORDS, len(template_words))
        begin = max(min_diag - band, bounds.start)
        text_words = words.strings(
            slice(begin, min(max_diag + band + len(template_words), bounds.stop))
        )
        while self._has_required(template_idx, text_words):
            pairs = align(
                template_words,
                text_words,
                min_diag - band - begin,
                max_diag + band - begin,
            )
            coverage = len(pairs) / len(template_words)
            if not pairs or coverage < self._min_coverage:
                return
            first, last = pairs[0][1], pairs[-1][1]
            if self._has_required(template_idx, text_words[first : last + 1]):
                yield Match(
                    len(pairs), coverage, template_idx, begin + first, begin + last
                )
            text_words[first : last + 1] = [""] * (last + 1 - first)

    def _has_required(self, template_idx: int, text_words: list[str]) -> bool:
        padded_text = f" {' '.join(text_words)} "
        return all(
            f" {phrase} " in padded_text for phrase in self._required[template_idx]
        )

    def _chosen(
        self, words: Words, text_idx: int, matches: list[Match] | None
    ) -> list[tuple]:
        if not matches:
            return []
        (starts, ends), word_offset = words.offsets(text_idx), words.firsts[text_idx]
        is_matched = np.zeros(len(starts), bool)
        selected = []
        for match in sorted(
            matches, key=lambda m: (-m.aligned, -m.coverage, m.template, m.first)
        ):
            first = match.first - word_offset
            last = match.last - word_offset
            if not is_matched[first : last + 1].any():
                is_matched[first : last + 1] = True
                license_id = self._templates[match.template].license
                selected.append((license_id, starts[first], ends[last], match.coverage))
        return sorted(selected, key=lambda match: match[1])

    def _split(self, text: str) -> list[str]:
        return Words([text], self._alphabet).strings(slice(None))
