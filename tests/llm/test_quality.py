import re
from collections import Counter
from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    split_words,
)
from tests.support import make_df, get_query_plan, collect_sorted
from tideline.llm.quality import (
    RULES,
    TOO_SHORT,
    QualityRule,
    RuleEstimate,
    apply_quality_rules,
    order_rules,
    plan_cascade,
)
from tideline.llm.text_measures import MEASURES

# Synthetic low-quality texts, each keyed by the only rule that rejects it.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "repetitive": " ".join([generate_text(2, 10)] * 8),
    "symbols": generate_text(3, 80).replace(" ", "# "),
    "repeated_lines": "\n".join(
        f"{generate_text(n, 9)}\nmenu\nhome" for n in range(10)
    ),
    "shouting": generate_text(5, 80).upper(),
    "odd_word_length": " ".join(
        generate_text(n, 9).replace(" ", "") for n in range(60)
    ),
    "few_letters": " ".join(map(str, range(100, 180))),
}


def make_cascade(*rules):
    return [RuleEstimate(rule, 1, 0) for rule in rules]


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_capitals": sum(map(str.isupper, text)),
        "n_letterless_words": sum(not any(map(str.isalpha, word)) for word in words),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_metrics_match_reference_implementation():
    fragments = [
        "a ",
        "b ",
        "É",
        "7 ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "#",
        "<",
        "😀",
        " ",
        "a\n",
    ]
    rows = [
        (n, "".join(Random(n).choices(fragments, k=n))) for n in range(150)
    ] + EDGE_CASE_ROWS
    result = apply_quality_rules(
        make_documents_df(rows), [], list(MEASURES), keep=["text", "n_words"]
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        assert {name: row[name] for name in MEASURES} == reference_metrics(
            row.text or ""
        )


def test_each_rule_rejects_its_sample_regardless_of_order():
    rows = [
        *LOW_QUALITY_TEXTS.items(),
        (None, generate_text(9, 50)),
        (None, generate_text(9, 20_000)),
        ("too_short", None),
    ]
    docs_df = make_documents_df(rows, "doc_id string, text string")
    cascade = plan_cascade(docs_df)
    assert {step.rule for step in cascade} == set(RULES)
    assert all(step.nanoseconds > 0 and step.selectivity > 0 for step in cascade)
    for steps in (cascade, cascade[::-1]):
        for expected, rejected_by, kept in apply_quality_rules(
            docs_df, steps
        ).collect():
            assert (rejected_by, kept) == (expected, expected is None)


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    outcomes = {
        (True, True, False): 50,
        (False, False, True): 10,
        (False, False, False): 40,
    }
    cascade = order_rules(RULES[:3], [20, 10, 100], outcomes)
    assert [RULES.index(step.rule) for step in cascade] == [1, 2, 0]
    assert [step.selectivity for step in cascade] == [0.5, 0.2, 0]


def test_cascade_short_circuits_after_rejection():
    asserting_rule = QualityRule(
        "trap", ("n_words",), lambda n_words: assert_true(n_words >= 50).isNotNull()
    )
    result_df = apply_quality_rules(
        make_documents_df([(1, "few"), (2, generate_text(2, 50))]),
        make_cascade(TOO_SHORT, asserting_rule),
    )
    assert collect_sorted(result_df.where("kept"), "doc_id") == [(2,)]


def test_query_plan_has_no_python_udf_or_shuffle(spark):
    docs_df = spark.range(5).select(
        col("id").alias("doc_id"), F.bin("id").alias("text")
    )
    plan = get_query_plan(apply_quality_rules(docs_df, make_cascade(*RULES)))
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)


def test_empty_table():
    assert apply_quality_rules(make_df("doc_id long, text string", [])).collect() == []
