"""Tests that skew handling spreads hot keys across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, row_number, struct

from tests.support import make_df, get_query_plan, collect_sorted
from tideline.operators import running
from tideline.operators.joins import anti_join, semi_join
from tideline.operators.paging import balanced_key_ranges, offset_limit, paginate
from tideline.operators.skew import find_hot_groups, sort_key

NUM_ROWS = 6_000


@pytest.fixture
def skewed(spark):
    """Return rows where a third of the keys are 'hot' and a third null; some times and values are null."""
    return spark.range(0, NUM_ROWS, numPartitions=16).selectExpr(
        "id AS seq",
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN concat('k', id % 500) END AS key",
        "nullif(pmod(hash(id), 40), 0) AS time",
        "nullif(pmod(hash(id, 1), 9000), 7) AS value",
    )


def test_sliced_window_functions_match_native_windows(skewed):
    value = col("value")
    window_functions = {
        "place": running.row_number(),
        "size": running.group_size(),
        "before": running.lag(value),
        "after": running.lead(value),
        "record": running.max_before(value),
    }
    window = Window.partitionBy("key").orderBy("time", "seq")
    expected_df = skewed.select(
        "*",
        row_number().over(window),
        F.count("*").over(Window.partitionBy("key")),
        lag(struct(value)).over(window),
        lead(struct(value)).over(window),
        F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    sliced_df = running.with_window_columns(
        skewed, ["key"], ["time", "seq"], window_functions
    )
    assert "_slice" in get_query_plan(sliced_df)
    assert collect_sorted(sliced_df) == collect_sorted(expected_df)


def test_hot_group_slice_size_is_bounded(skewed):
    hot_groups = find_hot_groups(skewed, ["key"], ["time", "seq"])
    hot_df = skewed.filter(hot_groups.contains_row)
    assert collect_sorted(hot_df.select("key").distinct()) == [(None,), ("hot",)]
    sliced_df = hot_groups.cuts.with_slice(
        hot_df, sort_key(["key"], ["time", "seq"]), "slice"
    )
    assert (
        max(row["count"] for row in sliced_df.groupBy("key", "slice").count().collect())
        < NUM_ROWS / 8
    )


def test_uses_native_window_without_hot_groups(skewed):
    uniform_df = skewed.filter(col("key").startswith("k"))
    assert "Join" not in get_query_plan(
        running.with_window_columns(
            uniform_df, ["key"], ["seq"], {"n": running.row_number()}
        )
    )


def test_duplicate_rows_are_split_and_numbered_consecutively(skewed):
    duplicates_df = skewed.select("key", lit(1).alias("time"))
    pages_df = paginate(duplicates_df, ["key"], ["time"], page_rows=900)
    assert "_tie" in get_query_plan(pages_df)
    assert collect_sorted(
        pages_df.filter("key = 'hot'"), "record_no", "page_no", "page_rows"
    ) == [
        (record_no, record_no // 900, 900 if record_no < 1800 else 200)
        for record_no in range(NUM_ROWS // 3)
    ]


def test_semi_and_anti_joins_preserve_all_hot_key_rows(skewed, either_join):
    keys_df = make_df("key string", [("hot",), ("hot",), ("k1",), (None,)])
    is_matched = col("key").isin("hot", "k1").eqNullSafe(True)
    assert ("_salt" in get_query_plan(semi_join(skewed, keys_df))) == (
        either_join == "shuffle"
    )
    assert collect_sorted(semi_join(skewed, keys_df)) == collect_sorted(
        skewed.filter(is_matched)
    )
    assert collect_sorted(anti_join(skewed, keys_df)) == collect_sorted(
        skewed.filter(~is_matched)
    )
    assert (
        semi_join(skewed, keys_df, null_safe=["key"]).filter("key IS NULL").count()
        == NUM_ROWS // 3
    )


@pytest.mark.parametrize(
    ("offset", "limit"), [(0, 10), (4_321, 700), (5_990, 50), (9_000, 5)]
)
def test_offset_limit_matches_slice_of_sorted_table(skewed, offset, limit):
    numbered_rows = [
        (record_no, *row)
        for record_no, row in enumerate(collect_sorted(skewed, "time", "seq"))
    ]
    result_df = offset_limit(skewed, ["time", "seq"], offset, limit, slack_rows=100)
    assert (
        collect_sorted(result_df, "record_no", "time", "seq")
        == numbered_rows[offset : offset + limit]
    )


@pytest.mark.parametrize("count", [0, 1, 15, 17, 1_000])
def test_key_ranges_are_balanced_for_sparse_keys_beyond_double_precision(count):
    ids = sorted(i if i % 2 else 2**62 + i for i in range(-3, count - 3))
    ranges = collect_sorted(
        balanced_key_ranges(make_df("id bigint", [(key,) for key in ids]), "id", 16)
    )
    assert [row[0] for row in ranges] == list(range(min(count, 16)))
    covered_ids = []
    for _, min_id, max_id, row_count in ranges:
        ids_in_range = [key for key in ids if min_id <= key <= max_id]
        assert (ids_in_range[0], ids_in_range[-1], len(ids_in_range)) == (
            min_id,
            max_id,
            row_count,
        )
        assert abs(row_count - count / 16) <= 1
        covered_ids += ids_in_range
    assert covered_ids == ids


def test_sampled_key_ranges_are_approximately_balanced(spark):
    squares_df = spark.range(1_600_000).selectExpr("id * id AS id")
    ranges = balanced_key_ranges(squares_df, "id", 16).collect()
    assert sum(row.row_count for row in ranges) == 1_600_000
    assert all(abs(row.row_count - 100_000) < 5_000 for row in ranges)
