"""The email address and low-quality texts in these tests are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.corpus import make_documents_df, generate_text
from tests.support import make_df, sort_rows, collect_sorted
from tideline.llm import stages
from tideline.llm.tokens import Tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text(1000, 30)


def make_document_rows(*pairs):
    return [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in pairs
    ]


@pytest.fixture
def folder(tmp_path):
    make_df("item_id long, text string", [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    clean = make_document_rows(
        (1, generate_text(1, 3000)),
        (2, generate_text(2, 80)),
        (None, generate_text(3, 80)),
    )
    low_quality = make_document_rows(
        (10, None), (11, ""), (12, generate_text(12, 80).upper()), (0, "spam " * 99)
    )
    duplicates = make_document_rows(
        (20, generate_text(1, 3000) + " more"),
        (None, generate_text(2, 80)),
        (2, generate_text(2, 80)),
    )
    contaminated = make_document_rows(
        (30, f"{generate_text(30, 60)} {BENCHMARK_ITEM}"),
        (1, f"{BENCHMARK_ITEM} {generate_text(31, 60)}"),
    )
    with_pii = make_document_rows((40, f"{generate_text(40, 60)} ada@example.com"))
    masked = make_document_rows((40, f"{generate_text(40, 60)} [EMAIL]"))
    remaining_by_stage = [
        duplicates + contaminated + with_pii,
        contaminated + with_pii,
        with_pii,
        masked,
    ]

    docs_df = make_documents_df(clean + low_quality + remaining_by_stage[0], SCHEMA)
    for (_, stage), remaining in zip(
        corpus_pipeline.STAGES[:-1], remaining_by_stage, strict=True
    ):
        result_df = stage(spark, docs_df, folder)
        assert result_df.dtypes == docs_df.dtypes[:5]
        assert collect_sorted(result_df) == sort_rows(clean + remaining)
        docs_df = make_documents_df(clean + remaining, SCHEMA)
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder)
    assert {row.doc_id for row in packed_df.collect()} == {None, 1, 2, 40}


def test_packing_preserves_all_tokens(spark, folder):
    text = f"{generate_text(1, 3000)} [EMAIL]"
    tokenizer = Tokenizer()
    packed_df = stages.pack_into_batches(
        spark, make_documents_df(make_document_rows((1, text)), SCHEMA), folder
    )
    rows = sorted(packed_df.collect(), key=lambda row: row.token_start)
    *token_ids, last_token = [token for row in rows for token in row.token_ids]
    assert len(rows) > 1 and all(len(row.token_ids) == row.n_tokens for row in rows)
    assert (tokenizer.encoding.decode(token_ids), last_token) == (
        text,
        tokenizer.end_of_text,
    )


def test_downstream_stages_handle_null_and_empty_text(spark, folder):
    rows = make_document_rows((None, None), (1, None), (2, ""))
    docs_df = make_documents_df(rows, SCHEMA)
    assert collect_sorted(stages.drop_near_duplicates(spark, docs_df, folder)) == [
        rows[1]
    ]
    assert (
        collect_sorted(stages.drop_contaminated_documents(spark, docs_df, folder))
        == rows
    )
    assert collect_sorted(stages.mask_pii(spark, docs_df, folder)) == rows
    assert (
        collect_sorted(stages.pack_into_batches(spark, docs_df, folder), "n_tokens")
        == [(1,)] * 3
    )


def test_pipeline_handles_empty_table(spark, folder):
    make_df(SCHEMA, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run_pipeline(spark, folder).collect() == []
