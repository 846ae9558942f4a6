import math
import re
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import collect_sorted, track_shuffle_rows
from tideline.llm.language import fit_language_model, identify_languages

SCHEMA = "doc_id long, text string, lang string"
# Partially overlapping syllable sets for three synthetic languages.
LANGUAGES = {
    "aa": ("ta", "ne", "ro", "mi", "sha", "wen", "the"),
    "bb": ("ta", "ne", "kö", "zu", "pf", "ich", "ung"),
    "cc": ("ta", "ro", "ña", "qué", "llo", "ez", "dí"),
}
TRAINING_ROWS = [
    (n, generate_text(n, 150, LANGUAGES[lang]), lang)
    for lang in LANGUAGES
    for n in range(4)
]


def extract_features(word, size):
    padded = f" {word} " if size > 1 else word
    return (
        [padded[i : i + size] for i in range(len(padded) - size + 1)]
        if size
        else [word]
    )


def reference_prediction(text, training_rows=TRAINING_ROWS):
    counts = defaultdict(Counter)
    for _, content, lang in training_rows:
        for size in range(5):
            counts[lang, size].update(
                f for word in content.split() for f in extract_features(word, size)
            )
    log_probs = {
        key: {f: math.log10(n / c.total()) for f, n in c.items()}
        for key, c in counts.items()
    }
    penalty = min(min(table.values()) for table in log_probs.values()) - 1
    words = re.findall(r"[^\W\d_]+", text.casefold())
    mean_scores = dict.fromkeys(LANGUAGES, 0)
    for word in words:
        for size in (0, 4, 3, 2, 1):
            known_features = [
                f
                for f in extract_features(word, size)
                if any(f in log_probs[language, size] for language in LANGUAGES)
            ]
            for lang in LANGUAGES if known_features else ():
                total = sum(
                    log_probs[lang, size].get(feature, penalty)
                    for feature in known_features
                )
                mean_scores[lang] += total / len(known_features) / len(words)
            if known_features:
                break
    best_lang = max(mean_scores, key=mean_scores.get)
    return best_lang, pytest.approx(
        10 ** mean_scores[best_lang] / sum(10**mean for mean in mean_scores.values())
    )


@pytest.fixture(scope="module")
def model(spark):
    ignored_rows = [
        (50, "ta ta ta xylophone", None),
        (51, None, "aa"),
        (52, "12 !", "dd"),
    ]
    return fit_language_model(make_documents_df(TRAINING_ROWS + ignored_rows, SCHEMA))


def test_held_out_predictions_match_labels_and_reference_scores(model):
    rows = [
        (n, generate_text(n, 12, LANGUAGES[lang]), lang)
        for lang in LANGUAGES
        for n in range(10, 20)
    ]
    rows += [(30, "KÖZUPFICHUNGKÖ!", "bb"), (31, "xñx", "cc"), (32, "文字", "aa")]
    for row in identify_languages(
        make_documents_df(rows, SCHEMA), model, keep=["text", "lang"]
    ).collect():
        assert row.lang_pred == row.lang
        assert (row.lang_pred, row.score) == reference_prediction(row.text)


def test_model_exceeding_max_entries_retains_all_words_and_ngrams():
    training_rows = [*TRAINING_ROWS, (60, "ta" * 40, "bb")]
    model = fit_language_model(
        make_documents_df(training_rows, SCHEMA), max_entries=200
    )
    texts = [
        generate_text(n, 12, syllables)
        for syllables in LANGUAGES.values()
        for n in (0, 10, 11)
    ]
    texts += ["ta" * 40, "KÖZUPFICHUNGKÖ! " * 30, "xñx ta", "文字"]
    docs_df = make_documents_df([*enumerate(texts), (None, None), (None, "12 !")])
    actual = {
        row.text: row[1:]
        for row in identify_languages(docs_df, model, keep=["text"]).collect()
    }
    expected = {text: reference_prediction(text, training_rows) for text in texts}
    assert actual == expected | dict.fromkeys([None, "12 !"], ("und", 0))


def test_large_vocabulary_is_counted_exactly_without_shuffling_a_row_per_word(spark):
    training_rows = [
        (n, generate_text(n, 5_000), lang) for n, lang in enumerate([*LANGUAGES] * 2)
    ]
    with track_shuffle_rows(spark) as get_shuffle_rows:
        model = fit_language_model(
            make_documents_df(training_rows, SCHEMA), max_entries=3_000
        )
    assert get_shuffle_rows() < len(
        {word for _, text, _ in training_rows for word in text.split()}
    )
    docs_df = make_documents_df((n, generate_text(n, 60)) for n in (10, 11))
    for row in identify_languages(docs_df, model, keep=["text"]).collect():
        assert (row.lang_pred, row.score) == reference_prediction(
            row.text, training_rows
        )


def test_rare_words_are_joined_without_shuffling_a_row_per_occurrence(spark):
    training_rows = [
        (n, generate_text(n, 5_000), lang) for n, lang in enumerate([*LANGUAGES] * 2)
    ]
    model = fit_language_model(
        make_documents_df(training_rows, SCHEMA), max_entries=6_000
    )
    docs_df = make_documents_df(
        [(10, generate_text(10, 60)), (11, generate_text(11, 600_000))]
    )
    with track_shuffle_rows(spark) as get_shuffle_rows:
        actual = collect_sorted(identify_languages(docs_df, model))
    assert get_shuffle_rows() < 10_000
    expected = collect_sorted(
        identify_languages(
            docs_df, fit_language_model(make_documents_df(training_rows, SCHEMA))
        )
    )
    assert actual == [
        (doc_id, lang, pytest.approx(score, abs=1e-9))
        for doc_id, lang, score in expected
    ]


def test_join_based_model_matches_in_memory_model_on_edge_cases_and_hot_keys(
    either_join,
):
    rows = [*TRAINING_ROWS, (50, "ta", None), (51, None, "aa"), (52, "wenx", "bb")]
    training_df = make_documents_df(rows, SCHEMA)
    join_model = fit_language_model(training_df, max_entries=200)
    in_memory_model = fit_language_model(training_df)
    docs_df = make_documents_df(
        [*EDGE_CASE_ROWS, (1, "wenx " * 20_000), (2, "ñaköx " * 20_000)]
    )
    assert collect_sorted(identify_languages(docs_df, join_model)) == [
        (doc_id, lang, pytest.approx(score, abs=1e-9))
        for doc_id, lang, score in collect_sorted(
            identify_languages(docs_df, in_memory_model)
        )
    ]
    assert identify_languages(make_documents_df([]), join_model).collect() == []


def test_texts_without_letters_are_undetermined(model):
    rows = [*EDGE_CASE_ROWS, (1, "12 + 3 ́ 😀")]
    predictions = identify_languages(
        make_documents_df(rows), model, keep=["doc_id", "score"]
    ).collect()
    assert len(predictions) == len(rows)
    assert {row.doc_id for row in predictions if row[1:] == ("und", 0)} == {
        1,
        901,
        902,
        903,
    }
    assert all(
        row.lang_pred in (*LANGUAGES, "und") and 0 <= row.score <= 1
        for row in predictions
    )


def test_empty_tables(model):
    assert identify_languages(make_documents_df([]), model).collect() == []
    empty_model = fit_language_model(make_documents_df([], SCHEMA))
    assert identify_languages(
        make_documents_df([(1, "tane")]), empty_model
    ).collect() == [(1, "und", 0)]
