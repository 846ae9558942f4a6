"""All addresses and numbers in these tests are synthetic."""

import re
from itertools import combinations
from random import Random
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import collect_sorted
from tideline.llm.personal_data import (
    find_pii,
    fit_tagger,
    label_by_patterns,
    resolve_overlapping_spans,
)
from tideline.llm.personal_patterns import is_valid, find_pattern_matches
from tideline.llm.tagger import (
    Span,
    Tagger,
    Weights,
    best_tags,
    lstm_steps,
    may_hold_span,
)
from tideline.llm.tagger_training import initialize_weights, loss_and_gradients

CARD_NUMBER = "4111 1111 1111 1111"
STARTS_AND_SIZES = st.tuples(st.integers(0, 9), st.integers(1, 5))


def generate_fake_pii(rng):
    name, host = generate_text(rng.randrange(10**6), 2).split()
    return [
        f"{name}.{rng.randrange(99)}@{host}.example.com",
        ".".join(str(rng.randrange(256)) for _ in range(4)),
        str(rng.randrange(10**15, 10**16)),
        f"+1 ({rng.randrange(200, 999)}) 555-01{rng.randrange(10, 99)}",
    ]


def reference_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match[0])]

    def passes_luhn(digits):
        return (
            sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1]))
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m[0].split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 13 <= len(extract_digits(m)) <= 19
            and passes_luhn(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 9 <= len(extract_digits(m)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, validator) in rules.items()
        for match in filter(validator, re.finditer(pattern, text))
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    rng = Random(1)
    rows = [
        (
            n,
            f"{generate_text(n, 30)} {rng.choice([*generate_fake_pii(rng), '', ''])} {generate_text(-n, 30)}",
        )
        for n in range(600)
    ]
    return fit_tagger(label_by_patterns(make_documents_df(rows + EDGE_CASE_ROWS)))


def test_patterns_match_reference_regexes():
    fragments = [
        "1.",
        "0255.",
        "256",
        "4111",
        "0000",
        " ",
        "-",
        "+",
        "(",
        "a",
        "@",
        "b.c",
        "é",
        ".",
    ]
    kinds = set()
    for seed in range(3000):
        text = "".join(Random(seed).choices(fragments, k=40))
        spans = [
            s
            for s in find_pattern_matches(text)
            if is_valid(s.kind, text[s.start : s.end])
        ]
        assert spans == reference_spans(text)
        kinds.update(span.kind for span in spans)
    assert kinds == {"email", "ip", "card", "phone"}


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = Weights(
        *(param.astype(float) for param in initialize_weights(rng, 3, 4, 3))
    )
    batch = rng.integers(6, size=(9, 2)), rng.integers(3, size=(9, 2))
    loss, gradients = loss_and_gradients(weights, *batch)
    for name, param in weights._asdict().items():
        direction = rng.normal(size=param.shape)
        perturbed_loss, _ = loss_and_gradients(
            weights._replace(**{name: param + 1e-7 * direction}), *batch
        )
        slope = (getattr(gradients, name) * direction).sum()
        assert (perturbed_loss - loss) / 1e-7 == pytest.approx(slope, rel=1e-3)


def test_decoding_matches_brute_force_search():
    rng = np.random.default_rng(2)
    scores = rng.normal(size=(5, 3, 40))
    transitions = rng.normal(size=(3, 3))
    scores[:, 0, ::2] += 4
    for window, decoded_path in enumerate(best_tags(scores, transitions).T.tolist()):
        path_scores = {
            path: scores[range(5), path, window].sum()
            + transitions[(0, *path[:-1]), path].sum()
            for path in np.ndindex(*[3] * 5)
        }
        assert tuple(decoded_path) == max(path_scores, key=path_scores.get)


def test_lstm_steps_reuse_buffers_and_match_reference_recurrence():
    rng = np.random.default_rng(3)
    weights = initialize_weights(rng, 3, 4, 3)
    symbols = rng.integers(128, size=(9, 5))
    first, *_, last = lstm_steps(weights, symbols)
    assert all(map(np.shares_memory, first, last))
    for direction, sequence in enumerate([symbols, symbols[::-1]]):
        hidden = cell = np.zeros((4, 5))
        for row in sequence:
            inputs = np.vstack([weights.embedding[row].T, hidden, np.ones(5)])
            input_gate, forget_gate, output_gate, candidate = np.split(
                (weights.gates[direction] @ inputs).clip(0, 1), 4
            )
            cell = (forget_gate * cell + input_gate * (candidate - 0.5)).clip(-1, 1)
            hidden = output_gate * cell
        assert last.hidden[direction] == pytest.approx(hidden, abs=1e-6)


@pytest.mark.parametrize("offset", [0, 1e6])
@pytest.mark.parametrize("length", [1, 2, 40])
def test_window_prefilter_has_no_false_negatives_despite_rounding(length, offset):
    rng = np.random.default_rng(length)
    for _ in range(20):
        scores = rng.normal(offset, size=(length, 4, 300)).astype(np.float32)
        scores[:, 0] += np.linspace(0, 8, 300)
        transitions = rng.normal(size=(4, 4)).astype(np.float32)
        has_span = best_tags(scores, transitions).any(axis=0)
        assert may_hold_span(scores, transitions)[has_span].all()


def test_window_prefilter_reduces_decoding_without_changing_proposals(tagger):
    texts = [
        f"{generate_text(n, 2_000)} {generate_fake_pii(Random(n))[n % 4]}"
        for n in range(40)
    ]
    texts += [f"{CARD_NUMBER}, " * 3_000, *(text or "" for _, text in EDGE_CASE_ROWS)]

    def run_tagger(prefilter):
        with (
            mock.patch("tideline.llm.tagger.may_hold_span", prefilter),
            mock.patch("tideline.llm.tagger.best_tags", wraps=best_tags) as decode_spy,
        ):
            proposals = list(tagger.proposals(texts, 512, 64))
        return proposals, sum(
            call.args[0].shape[2] for call in decode_spy.call_args_list
        )

    actual, decoded_windows = run_tagger(may_hold_span)
    expected, total_windows = run_tagger(
        lambda scores, _: np.ones(scores.shape[2], bool)
    )
    assert actual == expected and len(actual) > 40
    assert decoded_windows < total_windows / 4


@settings(deadline=None)
@given(st.dictionaries(STARTS_AND_SIZES, st.integers(1, 9), max_size=7))
def test_overlap_resolution_maximizes_total_score(proposals):
    def are_disjoint(spans):
        return all(
            a.end <= b.start or b.end <= a.start for a, b in combinations(spans, 2)
        )

    scores = {
        Span("kind", start, start + size): n for (start, size), n in proposals.items()
    }
    candidates = [
        subset
        for n in range(8)
        for subset in combinations(scores, n)
        if are_disjoint(subset)
    ]
    selected = resolve_overlapping_spans(scores)
    assert are_disjoint(selected)
    assert sum(map(scores.get, selected)) == max(
        sum(map(scores.get, subset)) for subset in candidates
    )


def test_tagger_detects_held_out_formats_across_window_boundaries(tagger):
    values = ["(212) 555-0142", "ada [at] example [dot] com", "192[.]10[.]2[.]144"]
    values.append(CARD_NUMBER.replace(" ", "."))
    rows = [
        (n, f"{generate_text(n, 90)[:n]} {values[n % 4]} {generate_text(n + 1, 90)}")
        for n in range(400, 480)
    ]
    result = find_pii(make_documents_df(rows), tagger, window=128, overlap=48).collect()
    spans = {
        row.doc_id: [(s.start, s.end, s.by_pattern) for s in row.spans]
        for row in result
    }
    exact_matches = [
        spans[n] == [(n + 1, n + 1 + len(values[n % 4]), False)] for n, _ in rows
    ]
    assert np.mean(exact_matches) >= 0.9


def test_masks_only_pii(tagger):
    non_pii_text = "On 2025-03-14 08:30 order 4111111111111112 cost 1,234,567.89 at 999.1.1.1 v1.2.3."
    long_text = generate_text(1, 20_000)
    rows = [
        *EDGE_CASE_ROWS,
        (1, non_pii_text),
        (2, f"{long_text} 😀 ada@example.com, {CARD_NUMBER} or 192.0.2.1"),
    ]
    result = find_pii(
        make_documents_df(rows), tagger, keep=["doc_id", "spans"]
    ).collect()
    assert len(result) == len(rows)
    assert {row.doc_id: row.masked for row in result if row.spans or row.masked} == {
        2: f"{long_text} 😀 [EMAIL], [CARD] or [IP]"
    }


def test_drops_spans_inside_long_numbers_or_out_of_bounds():
    weights = initialize_weights(np.random.default_rng(1), 3, 4, 2)
    weights.transitions[:, 1] += 100
    match_all_tagger = Tagger(("phone",), weights)
    rows = [(1, "7" * 300_000), (2, "555 010 0142"), (3, "")]
    assert collect_sorted(
        find_pii(make_documents_df(rows), match_all_tagger), "doc_id", "masked"
    ) == [
        (1, None),
        (2, "[PHONE]"),
        (3, None),
    ]


def test_falls_back_to_patterns_without_training_data():
    untrained_tagger = fit_tagger(label_by_patterns(make_documents_df([])))
    assert find_pii(make_documents_df([]), untrained_tagger).collect() == []
    assert (
        find_pii(make_documents_df([(1, CARD_NUMBER)]), untrained_tagger).first().masked
        == "[CARD]"
    )
