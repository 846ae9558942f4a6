import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tideline.llm.alignment import align
from tideline.llm.license_templates import MIT, TEMPLATES, LicenseTemplate
from tideline.llm.licenses import LicenseIndex, find_licenses, winnow
from tideline.llm.words import Alphabet, Words


def scan_licenses(*texts, templates=TEMPLATES):
    return LicenseIndex(templates, 0.8).scan(pa.array(texts))[0]


@settings(deadline=None)
@given(st.text("abc", max_size=12), st.text("abc", max_size=12))
def test_wide_band_alignment_matches_full_smith_waterman_score(template, text):
    scores = [[0] * (len(text) + 1) for _ in range(len(template) + 1)]
    for i, a in enumerate(template):
        for j, b in enumerate(text):
            diagonal = scores[i][j] + (2 if a == b else -1)
            scores[i + 1][j + 1] = max(
                0, diagonal, scores[i][j + 1] - 1, scores[i + 1][j] - 1
            )
    pairs = align(template, text, -12, 12)
    edits = sum(
        max(c - a, d - b) - 1 for (a, b), (c, d) in zip(pairs, pairs[1:], strict=False)
    )
    assert all(template[i] == text[j] for i, j in pairs)
    assert 2 * len(pairs) - edits == max(map(max, scores))
    assert all(1 <= j - i <= 2 for i, j in align(template, text, 1, 2))


@settings(deadline=None)
@given(st.text("abcd", min_size=8), st.lists(st.text("abcd "), min_size=4, max_size=4))
def test_common_substring_produces_shared_fingerprint(substring, fillers):
    words = Words(
        [substring.join(fillers[:2]), substring.join(fillers[2:])], Alphabet("L")
    )
    fingerprints, positions = winnow(words, gram=5, window=4)
    text_indices = words.text_of(positions)
    assert set(fingerprints[text_indices == 0]) & set(fingerprints[text_indices == 1])


def test_each_template_matches_only_its_own_license():
    texts = [
        f"{generate_text(n, n % 7)} {template.text} {generate_text(n, n % 3)}"
        for n, template in enumerate(TEMPLATES)
    ]
    for template, matches in zip(TEMPLATES, scan_licenses(*texts), strict=True):
        assert [(match[0], match[3]) for match in matches] == [(template.license, 1)]


def test_reports_coverage_and_span_for_edited_license_in_comment():
    edited = MIT.replace("free of charge", "at no cost at all").replace(
        "merge, publish,", ""
    )
    comment = edited.upper().replace("\n", "\n * ")
    ((match,),) = scan_licenses(f"ß😀 {comment} {generate_text(1, 50)}")
    assert match[:3] == ("MIT", 3, 2 + len(comment))
    assert 0.9 < match[3] < 1


def test_full_license_span_includes_disclaimer():
    full_license = f"""{MIT}\n\nThe software is provided "as is", without warranty of any kind, express or
    implied, including but not limited to the warranties of merchantability, fitness for a
    particular purpose and noninfringement. In no event shall the authors or copyright holders be
    liable for any claim, damages or other liability, whether in an action of contract, tort or
    otherwise, arising from, out of or in connection with the software or the use or other dealings
    in the software"""
    assert scan_licenses(f"{full_license}. {generate_text(1, 50)}") == [
        [("MIT", 0, len(full_license), 1)]
    ]

    texts = {
        template.license: template.text
        for template in TEMPLATES
        if "IN NO EVENT" in template.text
    }
    assert set(texts) == {"MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Unlicense"}
    for name, text in texts.items():
        assert scan_licenses(f"{text} {generate_text(2, 50)}") == [
            [(name, 0, len(text.rstrip("./>")), 1)]
        ]


def test_similar_notices_and_fragments_do_not_match():
    texts = ["Released under the XYZ License.", "Licensed under CC BY 3.0", MIT[:200]]
    assert scan_licenses(*texts, "All rights", "reserved", "") == [[]] * 6


def test_detects_repeated_and_very_short_notices():
    assert len(scan_licenses("All rights reserved. " * 200)[0]) == 200
    assert scan_licenses("is WTFPL", templates=[LicenseTemplate("W", "wtfpl")]) == [
        [("W", 3, 8, 1)]
    ]


def test_edge_case_rows_and_empty_table():
    rows = [
        *EDGE_CASE_ROWS,
        *[(None, f"{generate_text(1, 40_000)}\nAll rights reserved.")] * 2,
    ]
    actual = find_licenses(
        make_documents_df(rows), keep=["doc_id", "matches"]
    ).collect()
    assert sorted(len(row.matches) for row in actual) == [0] * len(EDGE_CASE_ROWS) + [
        1,
        1,
    ]
    assert find_licenses(make_documents_df([])).collect() == []
