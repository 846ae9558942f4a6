"""Small synthetic corpora and edge-case rows that every operator must handle."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import make_df

SYLLABLES = (
    "ta",
    "ne",
    "ro",
    "mi",
    "lu",
    "sek",
    "dor",
    "pa",
    "vin",
    "go",
    "eth",
    "bal",
)
# Names that operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "_row",
        "_0",
        "kept_0",
        "id",
        "key",
        "count",
        "word",
        "size",
        "start",
        "rank",
        "root",
    ),
    *(
        "kept",
        "score",
        "spans",
        "matches",
        "findings",
        "fingerprint",
        "slot",
        "n_words",
        "masked",
    ),
)


def generate_text(
    seed: int, num_words: int, syllables: Iterable[str] = SYLLABLES
) -> str:
    rng, pool = Random(seed), list(syllables)
    return " ".join(
        "".join(rng.choices(pool, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\x0b\x0c"),
    (904, "Ünï ÇODE 😀 straße \x00 文字"),
    (905, generate_text(905, 30_000)),
    (906, "z" * 50_000),
    (907, generate_text(907, 60)),
    (907, generate_text(907, 60)),
    (None, generate_text(908, 60)),
]


def make_documents_df(
    rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to expose name collisions."""
    return (
        make_df(schema, rows)
        .repartition(3)
        .withColumns({name: lit("x") for name in CONFLICTING_COLUMNS})
    )
