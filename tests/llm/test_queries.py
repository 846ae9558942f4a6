"""Run the queries on the sample tables, check schemas and compare with pure-Python results."""

import hashlib
import zlib
from collections import Counter

import pytest

from tests.llm.test_class_lm import tokenize
from tests.llm.test_credentials import reference_strong_spans
from tests.llm.test_personal_data import reference_spans
from tests.llm.test_quality import reference_metrics
from tests.llm.test_simhash import reference_simhash
from tideline.llm import queries
from tideline.llm.texts import read_table


@pytest.fixture(scope="module")
def run(spark, exports):
    """Return a query runner that checks leading columns and pairs each document with its one row."""
    docs_by_id = {row.doc_id: row for row in read_table(spark, exports).collect()}

    def run_query(query, columns):
        result_df = query(spark, exports)
        assert ", ".join(map(" ".join, result_df.dtypes)).startswith(
            f"doc_id bigint, {columns}"
        )
        rows = result_df.collect()
        assert sorted(row.doc_id for row in rows) == sorted(docs_by_id)
        return [(docs_by_id[row.doc_id], row) for row in rows]

    return run_query


def hash_spans(spans):
    return hashlib.sha256(
        ",".join("%s:%d:%d" % span for span in spans).encode()
    ).hexdigest()


def assign_fold(doc, num_folds):
    return zlib.crc32(str(doc.doc_id).encode()) % num_folds


def test_secret_scan(run):
    columns = "n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    for doc, row in run(queries.secret_scan, columns):
        spans = [(kind, *span) for span, kind in reference_strong_spans(doc.text)]
        assert (row.base_sha256, sum(row[1:4])) == (hash_spans(spans), len(spans))


def test_detect_pii(run):
    columns = (
        "n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string"
    )
    for doc, row in run(queries.detect_pii, f"{columns}, spans string"):
        spans = reference_spans(doc.text)
        assert (row.base_sha256, sum(row[1:5])) == (hash_spans(spans), len(spans))
        assert bool(row.spans) == bool(spans)


def test_predict_document_languages(run):
    pairs = run(
        queries.predict_document_languages,
        "held_out boolean, lang_pred string, score double",
    )
    assert all(row.held_out == (assign_fold(doc, 3) == 1) for doc, row in pairs)
    match_counts = Counter(
        row.lang_pred == doc.lang for doc, row in pairs if row.held_out
    )
    assert match_counts[True] >= 0.98 * match_counts.total()


def test_simhash_near_duplicates(run):
    pairs = run(
        queries.simhash_near_duplicates, "fingerprint string, component_id bigint"
    )
    assert all(
        row.fingerprint == f"{reference_simhash(doc.text):016x}" for doc, row in pairs
    )
    groups = {(doc.text, row.component_id) for doc, row in pairs}
    assert len(groups) == len({doc.text for doc, _ in pairs}) < len(pairs)


def test_class_model_scores(run):
    columns = "held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint"
    pairs = run(
        queries.class_model_scores, f"{columns}, base_score double, score double"
    )
    train_tokens = sum(
        len(tokenize(doc.text)) for doc, _ in pairs if assign_fold(doc, 10)
    )
    assert {row.train_tokens for _, row in pairs} == {train_tokens}
    assert sum(row.score - row.base_score for _, row in pairs if row.held_out) > 0


def test_evaluate_quality_rules(spark, exports, run):
    metric_names = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    columns = " bigint, ".join([*metric_names, "base_failed boolean, kept boolean"])
    labels = dict(
        read_table(spark, exports, "labels").select("doc_id", "quality").collect()
    )
    for doc, row in run(queries.evaluate_quality_rules, columns):
        assert list(row[1:6]) == list(
            map(reference_metrics(doc.text).get, metric_names)
        )
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed and labels.get(doc.doc_id, row.kept))


def test_detect_benchmark_contamination(spark, exports, run):
    items = [
        row.text.casefold() for row in read_table(spark, exports, "benchmark").collect()
    ]
    for doc, row in run(queries.detect_benchmark_contamination, "contaminated boolean"):
        assert row.contaminated == any(map(doc.text.casefold().__contains__, items))


def test_detect_licenses(run):
    for doc, row in run(queries.detect_licenses, "n_matches bigint, licenses string"):
        assert bool(row.n_matches) == any(
            keyword in doc.text.lower() for keyword in ("licens", "rights")
        )


def test_best_fit_shards(run):
    columns = "size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int"
    shard_sizes = Counter()
    for doc, row in run(queries.best_fit_shards, columns):
        assert row[1:4] == (
            len(doc.text.encode()) + 1,
            zlib.crc32(doc.text.encode()),
            "bytes",
        )
        shard_sizes[row.shard] += row.size
    assert sorted(shard_sizes) == list(range(16))
    assert max(shard_sizes.values()) < 1.01 * min(shard_sizes.values())
