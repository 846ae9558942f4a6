"""All credentials in this module are fake test values."""

import re
from random import Random

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import sort_rows, get_query_plan
from tideline.llm.credentials import find_secrets

ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
BARE_KEY = "madeUp0Key/" * 3 + "madeUp0"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def reference_strong_spans(text):
    spans = [
        (m.span(), "assign")
        for m in re.finditer(ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 12
    ]
    spans += [
        (m.span(), "access")
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    spans += [
        (m.span(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
    ]
    return sorted(spans)


def generate_random_text(seed, fragments, count):
    return "".join(Random(seed).choices(fragments, k=count))


def test_strong_findings_match_reference_regex_search():
    fragments = [
        "Token",
        "secret",
        "API_KEY",
        "0a1b2c3d",
        "AKIA",
        "MADEUP0",
        ": ",
        *'="😀\n',
    ]
    rows = [(seed, generate_random_text(seed, fragments, 150)) for seed in range(60)]
    rows += [
        *EDGE_CASE_ROWS,
        (70, f"{generate_text(1, 40_000)} {ACCESS_KEY_ID}"),
        (None, ACCESS_KEY_ID),
        (None, ACCESS_KEY_ID),
    ]
    result_df = find_secrets(make_documents_df(rows))
    actual = [
        (row.doc_id, [((f.start, f.end), f.kind) for f in row.findings if not f.weak])
        for row in result_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, reference_strong_spans(text or "")) for doc_id, text in rows
    )
    assert {kind for _, spans in actual for _, kind in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_query_plan(result_df)
    )


def test_weak_findings_require_nearby_complementary_finding():
    cases = {
        BARE_KEY: [],
        "password: hunter2": [],
        "user = ada\nhost = db.example.com": [],
        f"{ACCESS_KEY_ID} {BARE_KEY}": ["access", "bare_key"],
        f"{ACCESS_KEY_ID}\n \n{BARE_KEY}": ["access"],
        f"{ACCESS_KEY_ID}\n[other]\n{BARE_KEY}": ["access"],
        f"{ACCESS_KEY_ID}{' ' * 200}{BARE_KEY}": ["access", "bare_key"],
        f"{ACCESS_KEY_ID}{' ' * 201}{BARE_KEY}": ["access"],
        "user = ada\npassword = ${FROM_VAULT}": [],
        "user = ada\npwd = hunter2\nhost = db.example.com": [
            "account",
            "password",
            "host",
        ],
        "see postgres://ada:hunter2@db.example.com/app": ["url", "url_password"],
    }
    texts = list(cases)
    for doc_id, findings in find_secrets(make_documents_df(enumerate(texts))).collect():
        assert [finding.kind for finding in findings] == cases[texts[doc_id]]
        assert all(
            texts[doc_id][: finding.end].endswith(finding.value) for finding in findings
        )


def test_long_bare_keys_are_detected_near_complementary_finding():
    cases = {}
    for key in (BARE_KEY * 3, BARE_KEY * 2000):
        cases[f"Bearer {key}"] = []
        cases[f"https://api.example.com Bearer {key}"] = [
            ("url", 23),
            ("bare_key", len(key)),
        ]
        cases[f"{key} ASIA{'MADEUP00' * 2}"] = [
            ("bare_key", len(key)),
            ("session_id", 20),
        ]
    rows = sorted(find_secrets(make_documents_df(enumerate(cases))).collect())
    actual = [[(f.kind, f.end - f.start) for f in row.findings] for row in rows]
    assert actual == list(cases.values())


def test_linked_roles_match_pairwise_comparison():
    fragments = [
        f"{ACCESS_KEY_ID} ",
        "0a1b2c3d0a1b2c3d ",
        "x " * 9,
        "x ",
        "\n\n",
        "x " * 4,
    ]
    rows = [(seed, generate_random_text(seed, fragments, 120)) for seed in range(8)]
    for doc_id, findings in find_secrets(make_documents_df(rows), reach=20).collect():
        for finding in findings:
            gaps = [
                rows[doc_id][1][
                    min(finding.end, other.end) : max(finding.start, other.start)
                ]
                for other in findings
                if other.role != finding.role
            ]
            assert bool(finding.linked_roles) == any(
                len(gap) <= 20 and "\n\n" not in gap for gap in gaps
            )


def test_empty_table():
    assert (
        find_secrets(make_documents_df([]), keep=["doc_id", "findings"]).collect() == []
    )
