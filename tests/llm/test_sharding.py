import math
from collections import Counter, defaultdict
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import sort_rows, collect_sorted
from tideline.llm import best_fit
from tideline.llm.sharding import assign_shards, write_shards


def reference_best_fit(sizes, capacity):
    free_space, assignments = [], []
    for size in sorted(sizes, reverse=True):
        candidates = [
            (space, bin_id) for bin_id, space in enumerate(free_space) if space >= size
        ]
        free_space += [] if candidates else [capacity]
        assignments.append(min(candidates)[1] if candidates else len(free_space) - 1)
        free_space[assignments[-1]] -= size
    return assignments


@settings(deadline=None)
@given(st.lists(st.integers(1, 30), max_size=80), st.integers(1, 60), st.integers(1, 6))
def test_histogram_packing_matches_per_item_best_fit(sizes, capacity, max_bins):
    histogram = sorted(Counter(sizes).items(), reverse=True)
    runs = best_fit.best_fit_decreasing(histogram, capacity)
    assert [run.number for run in runs for _ in range(run.items)] == reference_best_fit(
        sizes, capacity
    )
    min_capacity_runs = best_fit.find_min_capacity_packing(histogram, max_bins)
    assert best_fit.count_bins(min_capacity_runs) <= max_bins
    assert sum(run.items for run in min_capacity_runs) == len(sizes)


def test_tree_stays_ordered_and_balanced():
    keys = [(free_space, 0) for free_space in range(2000)]
    tree = None
    for key in keys:
        tree = best_fit.insert(tree, key)
    for key in Random(1).sample(keys, 1700):
        tree = best_fit.remove(tree, key)
        keys.remove(key)
        assert best_fit.ceiling(tree, key) == next((k for k in keys if k >= key), None)
        assert tree.height <= 1.45 * math.log2(len(keys) + 2)


def test_oversized_group_leaves_other_shards_balanced():
    hot_rows = [(1000 + n, generate_text(0, 300)) for n in range(500)]
    rows = (
        [(n, generate_text(n % 700, 1 + n % 350)) for n in range(900)]
        + EDGE_CASE_ROWS
        + hot_rows
    )
    result = assign_shards(
        make_documents_df(rows), shards=5, keep=["doc_id", "text", "size"]
    ).collect()
    assert sort_rows(row[:3] for row in result) == sort_rows(
        (doc_id, text, len((text or "").encode()) + 1) for doc_id, text in rows
    )
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in result:
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[row.text or ""].add(row.shard)
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert sorted(shard_sizes) == [0, 1, 2, 3, 4]
    assert shard_sizes.pop(0) == len(hot_rows) * (len(hot_rows[0][1]) + 1)
    assert max(shard_sizes.values()) < 1.001 * min(shard_sizes.values())


def test_fixed_capacity_shards_round_trip(spark, tmp_path, either_join):
    rows = [(1, "a" * 6), (2, "b" * 5), (3, "c"), (4, "c"), (5, "dd"), (6, None)]
    assigned_df = assign_shards(
        make_documents_df(rows), capacity=10, keep=["doc_id", "text"]
    )
    write_shards(assigned_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    expected_assignments = [(0, 0), (1, 0), (1, 1), (1, 2), (0, 1), (2, 0)]
    assert collect_sorted(stored_df, "doc_id", "text", "shard", "slot") == [
        (*row, *assignment)
        for row, assignment in zip(rows, expected_assignments, strict=True)
    ]


def test_empty_table_and_conflicting_limits():
    assert assign_shards(make_documents_df([]), shards=3).collect() == []
    with pytest.raises(ValueError):
        assign_shards(make_documents_df([]), capacity=5, shards=3)
