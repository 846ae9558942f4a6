"""Build training examples for the PII tagger from labelled excerpts and data augmentation."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size, xxhash64

from tideline.llm.tagger import Span
from tideline.llm.tagger_training import EXAMPLE_LENGTH, Example
from tideline.llm.texts import sanitize_text
from tideline.session import checkpoint_df

SPANS_TYPE = "array<struct<kind string, start long, end long>>"

# Templates for common PII and non-PII number formats, where # stands for a digit.
PII_FORMATS = {
    "phone": (
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "### ### ####",
        "+## ## #### ####",
    ),
    "card": ("#### #### #### ####", "####-####-####-####", "####.####.####.####"),
    "ip": ("###[.]##[.]#[.]###", "##[.]###[.]###[.]##", "##.#.#.#"),
}
NON_PII_FORMATS = (
    "####",
    "####-##-##",
    "##/##/####",
    "####-##-## ##:##",
    "#,###,###.##",
    "#.##.#",
    "at",
)
AT_SIGNS = ("@", " @ ", " [at] ", "[at]", " (at) ", "(at)")
DOTS = (".", ".", " [dot] ", "(dot)", " dot ")


def sample_excerpts(labelled_df: DataFrame, max_examples: int) -> list[Example]:
    """Sample at most ``max_examples`` excerpts by hash from rows with ``text`` and ``spans``.

    Half are positive examples around spans, and half are negative examples around unlabelled digits
    or random positions.
    """
    source_df = labelled_df.select(
        sanitize_text("text").alias("text"), col("spans").cast(SPANS_TYPE)
    )

    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            excerpts = [
                excerpt
                for row in batch.to_pylist()
                for excerpt in _extract_excerpts(**row)
            ]
            yield pa.RecordBatch.from_pylist(excerpts, batch.schema)

    excerpts_df = checkpoint_df(
        source_df.mapInArrow(extract_from_batches, source_df.schema)
    )
    has_spans = size("spans") > 0
    positive_df, negative_df = (
        excerpts_df.filter(condition)
        .orderBy(xxhash64("text"), "text", "spans")
        .limit(max_examples // 2)
        for condition in (has_spans, ~has_spans)
    )
    sampled_rows = positive_df.collect() + negative_df.collect()
    return [
        Example(row.text, [Span(*span) for span in row.spans]) for row in sampled_rows
    ]


def _extract_excerpts(text: str, spans: list[dict] | None) -> Iterator[dict]:
    spans = [Span(**span) for span in spans or () if span and None not in span.values()]
    rng = Random(len(text))
    first_digit = re.search("[0-9]", text)
    midpoints = [
        (span.start + span.end) // 2 for span in rng.sample(spans, min(len(spans), 16))
    ]
    for midpoint in [
        *midpoints,
        first_digit.start() if first_digit else rng.randint(0, len(text)),
    ]:
        start = max(midpoint - EXAMPLE_LENGTH // 2 + rng.randint(-12, 12), 0)
        end = start + EXAMPLE_LENGTH
        overlapping = [span for span in spans if span.start < end and span.end > start]
        clipped = [
            (kind, max(a, start) - start, min(b, end) - start)
            for kind, a, b in overlapping
        ]
        yield {"text": text[start:end], "spans": clipped}


def augment_examples(
    examples: Sequence[Example], count: int, seed: int = 0
) -> list[Example]:
    """Generate examples by inserting reformatted PII and non-PII numbers into negative excerpts.

    This covers formats missing from the labelled data and keeps the tagger from memorizing values.
    """
    rng, values_by_kind = Random(seed), {}
    for text, spans in examples:
        for kind, start, end in spans:
            if start > 0 and end < EXAMPLE_LENGTH:
                values_by_kind.setdefault(kind, []).append(text[start:end])
    contexts = [text for text, spans in examples if not spans] or [""]

    def generate_example() -> Example:
        kind = rng.choice(list(values_by_kind))
        value = _augment_value(kind, rng.choice(values_by_kind[kind]), rng)
        words = rng.choice(contexts).split(" ")
        if rng.random() < 0.3:
            words.insert(
                rng.randrange(len(words)),
                _fill_random_digits(rng.choice(NON_PII_FORMATS), rng),
            )
        words = " ".join(words)[: max(EXAMPLE_LENGTH - len(value) - 2, 0)].split(" ")
        position = rng.randint(0, len(words))
        prefix = " ".join([*words[:position], ""])
        suffix = " ".join([rng.choice(["", "", "", ",", ".", "!"]), *words[position:]])
        return Example(
            prefix + value + suffix, [Span(kind, len(prefix), len(prefix) + len(value))]
        )

    return [generate_example() for _ in range(count if values_by_kind else 0)]


def _augment_value(kind: str, value: str, rng: Random) -> str:
    if kind == "email" and "@" in value:
        local_part, _, domain = value.partition("@")
        local_part = rng.choice(
            [local_part, local_part, re.sub("[^A-Za-z]", "", local_part) or local_part]
        )
        domain = rng.choice([domain, ".".join(domain.split(".")[-2:])])
        return local_part + rng.choice(AT_SIGNS) + domain.replace(".", rng.choice(DOTS))
    return _fill_random_digits(rng.choice([value, *PII_FORMATS.get(kind, ())]), rng)


def _fill_random_digits(template: str, rng: Random) -> str:
    return re.sub("#", lambda _: str(rng.randrange(10)), template)
