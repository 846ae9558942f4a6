"""Detect and mask PII: email addresses, IP addresses, card numbers and phone numbers.

Regex patterns match the standard formats. A character-level tagger scans each text in overlapping
windows for the rest, such as ``name [at] example [dot] com`` or a phone number with no country code.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from tideline.llm.personal_examples import SPANS_TYPE, sample_excerpts, augment_examples
from tideline.llm.personal_patterns import (
    KINDS,
    has_valid_format,
    is_valid,
    find_pattern_matches,
)
from tideline.llm.spread import limit_partitions, sample_texts
from tideline.llm.tagger import Span, Tagger
from tideline.llm.tagger_training import train_tagger
from tideline.llm.texts import map_texts

DETECTED_SPANS_SCHEMA = (
    "spans array<struct<kind string, start long, end long, by_pattern boolean>>"
)
ALPHANUMERIC_RUN = re.compile(r"[^\W_]*")
MAX_SPAN_EXTENSION = 64


def label_by_patterns(
    docs: DataFrame, sample_size: int = 10_000, text: str = "text"
) -> DataFrame:
    """Sample about ``sample_size`` texts and label their PII ``spans`` using the regex patterns."""

    def find_spans(content: str) -> list[Span]:
        return [
            s
            for s in find_pattern_matches(content)
            if has_valid_format(s.kind, content[s.start : s.end])
        ]

    def label_batch(texts: pa.Array) -> list[list]:
        return [list(map(find_spans, texts.to_pylist()))]

    sample_df = limit_partitions(sample_texts(docs, text, sample_size), sample_size)
    return map_texts(sample_df, label_batch, f"spans {SPANS_TYPE}", "text", ["text"])


def fit_tagger(labelled_df: DataFrame, max_examples: int = 2000) -> Tagger:
    """Train a tagger on ``text`` and ``spans`` (kind, start, end), labelled by hand or by pattern.

    Collects at most ``max_examples`` short excerpts and adds ``max_examples`` augmented examples.
    """
    excerpts = sample_excerpts(labelled_df, max_examples)
    return train_tagger(excerpts + augment_examples(excerpts, max_examples))


def find_pii(
    docs: DataFrame,
    tagger: Tagger,
    window: int = 512,
    overlap: int = 64,
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns, PII ``spans`` and ``masked`` text for each document.

    Spans are sorted by kind and start. Each has a ``kind``, ``start`` and ``end`` (code points, end
    exclusive) and a ``by_pattern`` flag. All valid pattern matches are included. Tagger spans go
    through the same validation and are added unless pattern matches fully cover them. ``masked``
    replaces each span with a placeholder such as ``[EMAIL]``, and is null if there are no spans.

    Null and empty texts have no spans, and long texts are not truncated. Ties between overlapping
    proposals go to the one that ends first. Rows are processed independently without a shuffle, so
    duplicate rows and null ids are preserved, and empty input gives empty output. An output column
    replaces a ``keep`` column of the same name.
    """
    if not 0 <= overlap < window:
        raise ValueError("the overlap must be shorter than the window")
    kind_order = {
        kind: rank for rank, kind in enumerate(dict.fromkeys([*KINDS, *tagger.kinds]))
    }

    def scan_batch(texts: pa.Array) -> list[list]:
        contents = texts.to_pylist()
        proposals = defaultdict(list)
        for i, span, score in tagger.proposals(contents, window, overlap):
            proposals[i].append((span, score))
        detected = [_spans(content, proposals[i]) for i, content in enumerate(contents)]
        return [
            [
                sorted(spans, key=lambda span: (kind_order[span[0]], *span[1:]))
                for spans in detected
            ],
            [
                mask_spans(*pair) if pair[1] else None
                for pair in zip(contents, detected, strict=True)
            ],
        ]

    return map_texts(
        docs, scan_batch, f"{DETECTED_SPANS_SCHEMA}, masked string", text, keep
    )


def resolve_overlapping_spans(scores: Mapping[Span, float]) -> list[Span]:
    """Select non-overlapping spans with the highest total score (weighted interval scheduling)."""
    spans = sorted(scores, key=lambda span: (span.end, span.start, span.kind))
    ends = [span.end for span in spans]
    totals = [0.0]
    for span in spans:
        totals.append(
            max(totals[-1], totals[bisect_right(ends, span.start)] + scores[span])
        )
    selected, i = [], len(spans)
    while i:
        if totals[i] > totals[i - 1]:
            selected.append(spans[i - 1])
            i = bisect_right(ends, selected[-1].start)
        else:
            i -= 1
    return selected[::-1]


def mask_spans(text: str, spans: Iterable[tuple]) -> str:
    """Replace each span with a ``[KIND]`` placeholder, merging overlapping spans."""
    parts, offset = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= offset:
            parts += [text[offset:start], f"[{kind.upper()}]"]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])


def _spans(text: str, proposals: Iterable[tuple[Span, float]]) -> list[tuple]:
    def is_valid_span(span: Span) -> bool:
        return span.start < span.end and is_valid(
            span.kind, text[span.start : span.end]
        )

    pattern_spans = list(filter(is_valid_span, find_pattern_matches(text)))
    scores = {}
    for proposal, score in proposals:
        if is_valid_span(span := _snap_to_word_boundaries(text, proposal)):
            scores[span] = max(score, scores.get(span, 0))
    covered = bytearray(len(text))
    for _, start, end in pattern_spans:
        covered[start:end] = b"\1" * (end - start)
    tagger_spans = [
        span
        for span in resolve_overlapping_spans(scores)
        if 0 in covered[span.start : span.end]
    ]
    return [(*span, True) for span in pattern_spans] + [
        (*span, False) for span in tagger_spans
    ]


def _snap_to_word_boundaries(text: str, span: Span) -> Span:
    """Trim punctuation from a span's edges and extend it to word or number boundaries.

    Returns an empty span if it lies deep inside a long alphanumeric run, as it is then not a
    standalone value.
    """
    kind = span.kind
    start = span.start
    end = min(span.end, len(text))
    while start < end and not (text[start].isalnum() or text[start] in "+("):
        start += 1
    while start < end and not text[end - 1].isalnum():
        end -= 1
    if start >= end:
        return Span(kind, end, end)
    chars_before = (
        ALPHANUMERIC_RUN.match(
            text[max(start - MAX_SPAN_EXTENSION, 0) : start + 1][::-1]
        ).end()
        - 1
    )
    chars_after = ALPHANUMERIC_RUN.match(text[end : end + MAX_SPAN_EXTENSION]).end()
    if MAX_SPAN_EXTENSION in (chars_before, chars_after):
        return Span(kind, end, end)
    return Span(kind, start - max(chars_before, 0), end + chars_after)
