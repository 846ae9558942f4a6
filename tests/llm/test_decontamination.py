from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import make_df, collect_sorted
from tideline.llm.decontamination import (
    LeakFinder,
    LeakSettings,
    find_leaks,
    iter_item_blocks,
    weighted_similarity,
    get_window_size,
)
from tideline.llm.hamming import HammingIndex, span_simhashes, window_simhashes
from tideline.llm.words import HASH_BASE, SpanHasher, code_points, expand, mix64

BENCHMARK_ITEMS = {
    1: generate_text(1001, 60),
    2: f"Straße {generate_text(1002, 17)}",
    3: "Quux zork?",
}


def make_benchmark_df(rows):
    return make_df("item_id long, text string", rows)


@pytest.mark.parametrize("length", [0, 1, 2, 7, 8, 9, 1000])
def test_span_hashes_match_reference_polynomial_hash(length):
    text = f"ß😀\x00{generate_text(length, length)}"[:length]
    starts = np.arange(length + 1)
    ends = np.minimum(starts + 5, length)
    polynomial_hashes = [
        sum(
            ord(char) * HASH_BASE**offset for offset, char in enumerate(text[start:end])
        )
        % 2**64
        for start, end in zip(starts, ends, strict=True)
    ]
    hashes = SpanHasher(code_points(text))(starts, ends)
    assert np.array_equal(hashes, mix64(np.array(polynomial_hashes, np.uint64)))


def test_window_simhashes_match_bitwise_majority_vote():
    hashes = np.random.default_rng(1).integers(2**64, size=330, dtype=np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    sizes = [1, 2, 3, 7, 8, 9, 31, 64, 65, 300, 330]
    simhashes_by_size = dict(window_simhashes(hashes, [*sizes, 331]))
    assert list(simhashes_by_size) == sizes
    for size, simhashes in simhashes_by_size.items():
        votes = np.array(
            [bits[start : start + size].sum(axis=0) for start in range(331 - size)]
        )
        assert (
            simhashes.tolist() == np.packbits(2 * votes > size).view(np.uint64).tolist()
        )
    span_hashes = span_simhashes(hashes, 330 - np.array(sizes), np.array(sizes))
    assert span_hashes.tolist() == [simhashes_by_size[size][-1] for size in sizes]


@pytest.mark.parametrize("radius", [0, 3, 6, 11])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=40, dtype=np.uint64).repeat(2)
    noise = np.packbits(rng.random((4000, 64)) < (radius + 1) / 64).view(np.uint64)
    probes = rng.choice(fingerprints, 4000) ^ noise
    expected = np.nonzero(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    assert len(expected[0]) > 1000
    assert np.array_equal(HammingIndex(fingerprints, radius).search(probes), expected)


def test_hamming_index_returns_all_pairs_within_radius_and_most_within_slack():
    rng = np.random.default_rng(5)
    fingerprints = rng.integers(2**64, size=1, dtype=np.uint64)
    noise = np.packbits(rng.random((4000, 64)) < 13 / 64).view(np.uint64)
    is_match = np.isin(
        np.arange(4000),
        HammingIndex(fingerprints, 11, slack=3).search(fingerprints ^ noise)[0],
    )
    distances = np.bitwise_count(noise)
    assert is_match[distances <= 11].all() and not is_match[distances > 14].any()
    assert is_match[(distances > 11) & (distances <= 14)].mean() > 0.85


@pytest.mark.parametrize("count", [1, 5, 64, 65])
def test_small_and_large_indexes_return_block_matches_within_radius_plus_slack(count):
    rng = np.random.default_rng(count)
    fingerprints = rng.choice(rng.integers(2**64, size=count, dtype=np.uint64), count)
    noise = np.packbits(rng.random((4000, 64)) < 14 / 64).view(np.uint64)
    probes = rng.choice(fingerprints, 4000) ^ noise
    block_distances = np.bitwise_count(
        (probes[:, None] ^ fingerprints).view(np.uint16)
    ).reshape(-1, count, 4)
    expected = np.nonzero(
        (block_distances.min(axis=2) <= 2) & (block_distances.sum(axis=2) <= 14)
    )
    assert np.array_equal(
        HammingIndex(fingerprints, 11, slack=3).search(probes), expected
    )


def test_false_positive_block_matches_are_pruned_before_reading_entries():
    probes = np.random.default_rng(6).integers(2**64, size=20_000, dtype=np.uint64)
    with mock.patch("tideline.llm.hamming.expand", wraps=expand) as expand_spy:
        probe_indices, _ = HammingIndex(probes[:10], 11).search(probes)
    assert probe_indices.tolist() == list(range(10))
    assert len(expand_spy.call_args.args[0]) == 4 * 10


EDITS = {
    "changed word": lambda words, filler: [
        *filler[:9],
        *words[:25],
        "x",
        *words[26:],
        *filler[9:],
    ],
    "changed end": lambda words, filler: [
        *filler[:9],
        *words[: -((len(words) - 4) // 9)],
        *filler,
    ],
    "cut end, alone": lambda words, filler: words[:-8],
    "lost word, alone": lambda words, filler: words[:25] + words[26:],
}


@pytest.mark.parametrize("shortest", [50, 130])
@pytest.mark.parametrize("edit", EDITS)
def test_recall_on_edited_items_is_close_to_brute_force(edit, shortest):
    items = [generate_text(seed, shortest + seed % 20).split() for seed in range(200)]
    texts = [
        EDITS[edit](item, generate_text(500 + n, 30).split())
        for n, item in enumerate(items)
    ]
    rows = [
        Row(item_id=n, text=" ".join(item), shared=None) for n, item in enumerate(items)
    ]
    (leaks,) = LeakFinder(rows, LeakSettings()).find(pa.array(map(" ".join, texts)))

    def has_similar_window(text, item):
        windows = (
            text[i : i + len(item)] for i in range(max(len(text) - len(item), 0) + 1)
        )
        return any(
            weighted_similarity(item, window, {}, 5) >= 0.8 for window in windows
        )

    expected = {
        (n, n) for n in range(len(items)) if has_similar_window(texts[n], items[n])
    }
    actual = {(n, leak[0]) for n, doc_leaks in enumerate(leaks) for leak in doc_leaks}
    assert len(expected) == len(items)
    assert actual <= expected and len(actual) >= 0.95 * len(expected)


# Synthetic edits, each with an item length at which no item-sized window reaches 0.8 similarity.
LENGTH_CHANGING_EDITS = {
    "cut end": (50, lambda words: words[:-8]),
    "cut start": (50, lambda words: words[8:]),
    "lost word": (46, lambda words: words[:22] + words[23:]),
    "inserted word": (46, lambda words: [*words[:22], "x", *words[22:]]),
}


@pytest.mark.parametrize("edit", LENGTH_CHANGING_EDITS)
def test_detects_embedded_items_with_insertions_or_deletions(edit):
    (length, apply_edit), filler = LENGTH_CHANGING_EDITS[edit], generate_text(
        1, 90, ("qu", "zy", "xo")
    )
    items = [generate_text(seed, length).split() for seed in range(200)]
    rows = [
        Row(item_id=n, text=" ".join(item), shared=None) for n, item in enumerate(items)
    ]
    texts = [" ".join([filler, *apply_edit(item), filler]) for item in items]
    (leaks,) = LeakFinder(rows, LeakSettings()).find(pa.array(texts))
    assert sum(map(len, leaks)) >= 0.95 * len(items)
    for n, (item, text) in enumerate(zip(items, texts, strict=True)):
        similarity = weighted_similarity(item, apply_edit(item), {}, 5)
        assert leaks[n] in (
            [],
            [(n, len(filler) + 1, len(text) - len(filler) - 1, similarity)],
        )


def test_window_sizes_bucket_lengths_with_bounded_error():
    sizes = {length: get_window_size(length) for length in range(2049)}
    assert all(sizes[length] == length for length in range(65))
    assert all(0 <= length - size <= length / 32 for length, size in sizes.items())
    assert len(set(sizes.values())) == 65 + 5 * 32


def test_items_with_same_window_size_are_verified_at_full_length():
    items = [generate_text(length, length) for length in range(256, 264)]
    rows = [Row(item_id=n, text=item, shared=None) for n, item in enumerate(items)]
    finder = LeakFinder(rows, LeakSettings())
    filler = generate_text(1, 40)
    for n, item in enumerate(items):
        suffix = item.split(" ", 1)[1]
        start = len(filler) + 1
        num_shingles = 252 + n
        (leaks,) = finder.find(
            pa.array([item, f"{filler} {item} {filler}", suffix, f"x {suffix}"])
        )
        assert leaks == [
            [(n, 0, len(item), 1)],
            [(n, start, start + len(item), 1)],
            [(n, 0, len(suffix), pytest.approx((num_shingles - 1) / num_shingles))],
            [(n, 2, len(suffix) + 2, pytest.approx((num_shingles - 1) / num_shingles))],
        ]


def test_blocks_contain_each_item_once_and_are_ordered_by_window_size():
    benchmark_df = make_benchmark_df(
        [(n, generate_text(n, 10 + n % 12)) for n in range(60)]
    )
    blocks = list(iter_item_blocks(benchmark_df, LeakSettings(block_bytes=5000)))
    sizes = [size for block in blocks for size in sorted({item.size for item in block})]
    assert len(blocks) == 4 and sizes == sorted(sizes)
    assert sorted(item.item_id for block in blocks for item in block) == list(range(60))


def test_reports_document_span_when_document_is_shorter_than_item():
    truncated = " ".join(BENCHMARK_ITEMS[1].split()[1:-1])
    leaks_df = find_leaks(
        make_documents_df([(1, f"({truncated})"), *EDGE_CASE_ROWS]),
        make_benchmark_df(BENCHMARK_ITEMS.items()),
    )
    assert collect_sorted(leaks_df) == [
        (1, 1, 1, 1 + len(truncated), pytest.approx(54 / 56))
    ]


def test_common_shingles_are_downweighted():
    item = "a b c d e f".split()
    window = "a b c d e x".split()
    shingle_counts = dict.fromkeys(["a b", "b c", "c d", "d e"], 100)
    assert weighted_similarity(item, window, {}, 2) == pytest.approx(4 / 6)
    assert weighted_similarity(item, window, shingle_counts, 2) < 0.4
    assert weighted_similarity(item, item, shingle_counts, 2) == 1


@pytest.mark.parametrize("block_bytes", [700, 1 << 20])
def test_detects_injected_items_with_correct_spans(block_bytes):
    words = BENCHMARK_ITEMS[1].split()
    edited = " ".join([*words[:30], "other", *words[31:]])
    uppercased = BENCHMARK_ITEMS[2].upper()
    injected = {
        1: (1, BENCHMARK_ITEMS[1], 1),
        2: (1, edited, pytest.approx(51 / 61)),
        3: (2, uppercased.replace(" ", "!!\n"), 1),
        None: (3, "quux, zork", 1),
    }
    prefix = f"ß😀 {generate_text(5, 20_000)} "
    rows = [
        (doc_id, f"{prefix}{passage}. Tail")
        for doc_id, (_, passage, _) in injected.items()
    ]
    rows += [
        (5, " ".join(words[:30])),
        (6, " ".join(words[30:])),
        (7, " ".join(words[::-1])),
    ]
    benchmark_df = make_benchmark_df(
        [*BENCHMARK_ITEMS.items(), (1, BENCHMARK_ITEMS[1]), (4, None), (None, "?!")]
    )
    leaks_df = find_leaks(
        make_documents_df(rows + EDGE_CASE_ROWS),
        benchmark_df,
        LeakSettings(block_bytes=block_bytes),
    )
    assert leaks_df.count() == len(injected)
    assert {row[0]: row[1:] for row in leaks_df.collect()} == {
        doc_id: (item_id, len(prefix), len(prefix) + len(passage), similarity)
        for doc_id, (item_id, passage, similarity) in injected.items()
    }


def test_ties_duplicates_and_empty_tables():
    docs_df = make_documents_df([(1, "quux zork quux zork")] * 2)
    benchmark_df = make_benchmark_df(BENCHMARK_ITEMS.items())
    assert (
        collect_sorted(find_leaks(docs_df, benchmark_df, keep=["doc_id", "start"]))
        == [(1, 3, 0, 9, 1)] * 2
    )
    assert find_leaks(docs_df, make_benchmark_df([])).collect() == []
    assert find_leaks(make_documents_df([]), benchmark_df).collect() == []
