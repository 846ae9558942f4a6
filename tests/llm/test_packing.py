from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import sort_rows, collect_sorted
from tideline.llm.packing import find_optimal_bucket_bounds, pack_batches
from tideline.llm.tokens import Tokenizer

HISTOGRAMS = st.dictionaries(
    st.integers(1, 40), st.integers(1, 9), min_size=1, max_size=8
)
LIMITS = {"max_length": 200, "buckets": 4, "token_budget": 1000}


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer()


@settings(deadline=None)
@given(HISTOGRAMS, st.integers(1, 5))
def test_bucket_bounds_minimize_padding(histogram, max_buckets):
    def total_padded_length(bounds):
        return sum(
            n * min(b for b in bounds if b >= length) for length, n in histogram.items()
        )

    lengths, counts = np.array(sorted(histogram.items())).T
    candidates = [
        (*subset, lengths[-1])
        for n in range(max_buckets)
        for subset in combinations(lengths, n)
    ]
    bounds = find_optimal_bucket_bounds(lengths, counts, max_buckets)
    assert len(bounds) <= max_buckets
    assert total_padded_length(bounds) == min(map(total_padded_length, candidates))


@settings(deadline=None)
@given(st.lists(st.text("ab's 1.\n\t é😀", max_size=30), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(tokenizer, texts):
    expected = [
        [*tokenizer.encoding.encode_ordinary(text), tokenizer.end_of_text]
        for text in texts
    ]
    sliced = pa.array(["left out", *texts])[1:]
    assert [ids.tolist() for ids in tokenizer.encode(sliced)] == expected
    assert tokenizer.count(sliced).tolist() == list(map(len, expected))


def test_batches_are_full_and_contain_each_token_once(tokenizer):
    rows = [
        (seed, generate_text(seed, seed % 70)) for seed in range(200)
    ] + EDGE_CASE_ROWS
    packed_rows = pack_batches(
        make_documents_df(rows), tokenizer, with_ids=True, **LIMITS
    ).collect()
    batches = defaultdict(list)
    chunks_by_doc = defaultdict(dict)
    for row in packed_rows:
        batches[row.batch_id].append(row)
        chunks_by_doc[row.doc_id][row.token_start] = row.token_ids

    for doc_id, text in rows:
        *ids, last_token = [
            token
            for _, chunk in sorted(chunks_by_doc[doc_id].items())
            for token in chunk
        ]
        assert (tokenizer.encoding.decode(ids), last_token) == (
            text or "",
            tokenizer.end_of_text,
        )
    total_tokens = tokenizer.count(pa.array([text or "" for _, text in rows])).sum()
    assert sum(row.n_tokens for row in packed_rows) == total_tokens

    bounds = find_optimal_bucket_bounds(
        *np.unique([row.n_tokens for row in packed_rows], return_counts=True), 4
    )
    assert all(
        row.padded_length == bounds[bounds >= row.n_tokens][0] for row in packed_rows
    )
    assert sorted(batches) == list(range(len(batches)))
    for batch_id, batch in batches.items():
        (length,) = {row.padded_length for row in batch}
        is_last_in_bucket = (
            batch_id + 1 not in batches
            or batches[batch_id + 1][0].padded_length > length
        )
        assert sorted(row.slot for row in batch) == list(range(len(batch)))
        assert len(batch) == 1000 // length or (
            is_last_in_bucket and len(batch) < 1000 // length
        )

    layout_df = pack_batches(make_documents_df(rows[::-1]), tokenizer, **LIMITS)
    assert collect_sorted(layout_df) == sort_rows(row[:-1] for row in packed_rows)


def test_empty_table_and_invalid_token_budget(tokenizer):
    assert (
        pack_batches(
            make_documents_df([]), tokenizer, keep=["doc_id", "slot", "_row"]
        ).collect()
        == []
    )
    with pytest.raises(ValueError):
        pack_batches(make_documents_df([]), tokenizer, max_length=10, token_budget=9)
