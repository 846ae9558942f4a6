"""Apply quality rules as one short-circuit expression, ordered by rejections per unit cost.

The rules use only built-in Spark SQL functions, and applying them requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, reflect, struct, when

from tideline.functions.columns import column, let
from tideline.llm.spread import sample_texts
from tideline.llm.text_measures import MEASURES
from tideline.llm.texts import passthrough_columns, sanitize_text


@dataclass(frozen=True)
class QualityRule:
    """A rule that rejects a text when ``rejects`` is true for the values of its ``measures``."""

    name: str
    measures: tuple[str, ...]
    rejects: Callable[..., Column]


@dataclass(frozen=True)
class RuleEstimate:
    """A cascade step: a rule, its time per text and the fraction of remaining texts it rejects."""

    rule: QualityRule
    nanoseconds: float
    selectivity: float


TOO_SHORT = QualityRule("too_short", ("n_words",), lambda words: words < 50)
REPETITIVE = QualityRule(
    "repetitive",
    ("n_repeat_words", "n_words"),
    lambda repeats, words: 2 * repeats > words,
)
RULES = (
    TOO_SHORT,
    REPETITIVE,
    QualityRule(
        "symbols", ("n_symbols", "n_words"), lambda symbols, words: 10 * symbols > words
    ),
    QualityRule(
        "repeated_lines",
        ("n_dup_lines", "n_lines"),
        lambda duplicates, lines: 2 * duplicates > lines,
    ),
    QualityRule(
        "shouting",
        ("n_capitals", "word_chars"),
        lambda capitals, chars: 2 * capitals > chars,
    ),
    QualityRule(
        "odd_word_length",
        ("word_chars", "n_words"),
        lambda chars, words: ~chars.between(2 * words, 15 * words),
    ),
    QualityRule(
        "few_letters",
        ("n_letterless_words", "n_words"),
        lambda letterless, words: 10 * letterless > 4 * words,
    ),
)


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    sample_size: int = 2000,
    text: str = "text",
) -> list[RuleEstimate]:
    """Order ``rules`` by profiling each on about ``sample_size`` untruncated texts.

    Sampling affects only the rule order, which never changes whether a text is kept.
    If the sample is empty, the input order is preserved.
    """
    reject_flags = [
        _first_failed_rule([rule], col("text"), {}).isNotNull() for rule in rules
    ]
    total_times = [F.sum(col("trials")[i]["nanoseconds"]) for i in range(len(rules))]
    outcomes = (
        sample_texts(docs, text, sample_size)
        .select(array(*map(_with_timing, reject_flags)).alias("trials"))
        .groupBy(col("trials.rejected").alias("verdicts"))
        .agg(count("*").alias("texts"), array(*total_times).alias("times"))
        .collect()
    )
    n_texts = max(sum(row.texts for row in outcomes), 1)
    costs = [sum(row.times[i] for row in outcomes) / n_texts for i in range(len(rules))]
    return order_rules(
        rules, costs, {tuple(row.verdicts): row.texts for row in outcomes}
    )


def order_rules(
    rules: Sequence[QualityRule],
    costs: Sequence[float],
    outcomes: Mapping[tuple[bool, ...], int],
) -> list[RuleEstimate]:
    """Order rules greedily by remaining texts rejected per unit cost, cheapest first on ties.

    ``outcomes`` maps each combination of rejection flags to its text count, so a rule gets no
    credit for texts that an earlier rule already rejected.
    """
    remaining, cascade = list(range(len(rules))), []
    while remaining:
        rejections = {
            i: sum(n for flags, n in outcomes.items() if flags[i]) for i in remaining
        }
        best = max(
            remaining, key=lambda i: (rejections[i] / max(costs[i], 1), -costs[i])
        )
        selectivity = rejections[best] / max(sum(outcomes.values()), 1)
        cascade.append(RuleEstimate(rules[best], costs[best], selectivity))
        outcomes = {flags: n for flags, n in outcomes.items() if not flags[best]}
        remaining.remove(best)
    return cascade


def apply_quality_rules(
    docs: DataFrame,
    cascade: Sequence[RuleEstimate] | None = None,
    report: Sequence[str] = (),
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns, ``report`` measures, ``rejected_by`` and ``kept`` per document.

    ``rejected_by`` names the first rule in ``cascade`` that rejects the text; later rules are not
    evaluated. By default the cascade is planned on ``docs``.

    Null texts are treated as empty, and so as too short. Long texts are not truncated. Rows are
    evaluated independently, so duplicate rows and null ids are preserved, and empty input gives
    empty output. An output column replaces a ``keep`` column of the same name.
    """
    cascade = plan_cascade(docs, text=text) if cascade is None else cascade
    keep_cols = passthrough_columns(keep, [*report, "rejected_by", "kept"])
    text_col = col("text")
    measures_df = docs.select(
        struct(*map(column, keep_cols)).alias("carried"),
        sanitize_text(text).alias("text"),
    ).select("*", *[MEASURES[name](text_col).alias(name) for name in report])
    computed = {name: col(name) for name in report}
    rejected_by = _first_failed_rule(
        [step.rule for step in cascade], text_col, computed
    )
    evaluated_df = measures_df.select(
        "carried.*", *report, rejected_by.alias("rejected_by")
    )
    return evaluated_df.withColumn("kept", col("rejected_by").isNull())


def _first_failed_rule(
    rules: Sequence[QualityRule], text: Column, computed: Mapping[str, Column]
) -> Column:
    """Return the name of the first rule that rejects the text, computing measures lazily."""
    if not rules:
        return lit(None).cast("string")
    rule = rules[0]
    if missing := next((name for name in rule.measures if name not in computed), None):
        measure = MEASURES[missing](text)
        return let(
            measure,
            lambda value: _first_failed_rule(rules, text, {**computed, missing: value}),
        )
    is_rejected = rule.rejects(*(computed[name] for name in rule.measures))
    return when(is_rejected, rule.name).otherwise(
        _first_failed_rule(rules[1:], text, computed)
    )


def _with_timing(is_rejected: Column) -> Column:
    """Return a struct of the rejection flag and its evaluation time on the executor."""

    def nano_time() -> Column:
        return reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")

    return let(
        nano_time(),
        lambda start: struct(
            is_rejected.alias("rejected"), (nano_time() - start).alias("nanoseconds")
        ),
    )
