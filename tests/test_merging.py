"""Tests for merging and deduplication with version ties, duplicates and nulls."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import create_map

from tests.support import march_datetime, make_df, sort_rows, collect_sorted
from tideline.errors import SchemaMismatchError
from tideline.operators.latest import (
    delete_superseded,
    min_row_per_key,
    keep_latest,
    rank_versions,
)
from tideline.operators.merge import merge_latest, get_rows_to_insert

VERSION_SCHEMA = "id int, version int, payload string"
EDGE_CASE_VERSIONS = [
    *[(1, 1, "a"), (1, 2, "b")],
    *[(2, 5, "c"), (2, 5, "d"), (2, 4, "e")],
    *[(3, None, "f"), (3, 7, "g")],
    *[(None, 1, "h"), (None, 2, "i")],
    (4, 9, "j"),
]
small_numbers = st.none() | st.integers(0, 3)
version_rows = st.lists(
    st.tuples(small_numbers, small_numbers, st.sampled_from("ab")), max_size=20
)


def collect_payloads(df):
    return "".join(row[0] for row in collect_sorted(df, "payload"))


def test_merge_inserts_unmatched_duplicates_and_null_keys(either_join):
    target_df = make_df("id int, payload string", [(1, "a"), (None, "b")])
    staged_df = make_df(
        "id int, payload string", [(1, "c"), (2, "d"), (2, "e"), (None, "f")]
    )
    assert collect_payloads(get_rows_to_insert(staged_df, target_df, ["id"])) == "def"


def test_nulls_match_only_in_null_safe_columns(either_join):
    df = make_df(VERSION_SCHEMA, [(1, None, "a"), (None, None, "b"), (2, 0, "c")])
    assert collect_payloads(get_rows_to_insert(df, df, ["id", "version"])) == "ab"
    assert (
        collect_payloads(
            get_rows_to_insert(df, df, ["id", "version"], null_safe=["VERSION"])
        )
        == "b"
    )


def test_versions_match_with_microsecond_precision_across_dates(either_join):
    schema = "id int, version timestamp_ntz, payload string"
    target_rows = [
        (1, march_datetime(1), "a"),
        (1, march_datetime(9), "b"),
        (1, None, "c"),
    ]
    new_rows = [
        (1, march_datetime(9).replace(microsecond=1), "d"),
        (1, march_datetime(5), "e"),
        (2, None, "f"),
    ]
    staged_df = make_df(schema, target_rows[1:] + new_rows)
    target_df = make_df(schema, target_rows)
    assert (
        collect_payloads(
            get_rows_to_insert(staged_df, target_df, ["id", "version"], ["version"])
        )
        == "def"
    )


def test_join_key_type_mismatch_raises():
    with pytest.raises(SchemaMismatchError, match="type conflict"):
        get_rows_to_insert(
            make_df("id string", [("01",)]), make_df("id int", [(1,)]), ["id"]
        )


def test_delete_superseded_drops_ties_and_versions_outranked_by_null():
    assert (
        collect_payloads(
            delete_superseded(
                make_df(VERSION_SCHEMA, EDGE_CASE_VERSIONS), ["id"], "version"
            )
        )
        == "bfhij"
    )


def test_keep_latest_preserves_every_id():
    assert (
        collect_payloads(
            keep_latest(
                make_df(VERSION_SCHEMA, EDGE_CASE_VERSIONS), ["id"], ["version"]
            )
        )
        == "bdghij"
    )


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(version_rows)
def test_deduplication_matches_reference_implementations(rows):
    groups = [
        [row for row in rows if row[0] == key]
        for key in {row[0] for row in rows} - {None}
    ]
    latest_rows = [sort_rows(group)[-1] for group in groups]
    superseded_versions = [
        row[:2]
        for group in groups
        for row in sorted(
            group, key=lambda row: (row[1] is None, row[1]), reverse=True
        )[1:]
    ]
    df = make_df(VERSION_SCHEMA, rows)
    null_key_rows = [row for row in rows if row[0] is None]
    assert collect_sorted(keep_latest(df, ["id"], ["version"])) == sort_rows(
        latest_rows + null_key_rows
    )
    assert collect_sorted(delete_superseded(df, ["id"], "version")) == sort_rows(
        row for row in rows if None in row or row[:2] not in superseded_versions
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(version_rows, version_rows)
def test_current_table_matches_latest_history_versions(target_rows, staged_rows):
    target_df, staged_df = (
        make_df(VERSION_SCHEMA, rows).dropna(subset="id")
        for rows in (target_rows, staged_rows)
    )
    history_df = target_df.union(
        get_rows_to_insert(staged_df, target_df, ["id", "version"], ["version"])
    )
    current_df = merge_latest(target_df, staged_df, ["id"], ["version"])
    latest_df = keep_latest(history_df, ["id"], ["version"])
    assert collect_sorted(current_df, "id", "version") == collect_sorted(
        latest_df, "id", "version"
    )
    assert collect_sorted(
        merge_latest(current_df, staged_df, ["id"], ["version"])
    ) == collect_sorted(current_df)


def test_merge_prefers_staged_row_on_version_tie_and_populates_new_column():
    target_df = make_df(
        "id int, version int, legacy string", [(1, 5, "x"), (2, 5, "y"), (4, 9, "z")]
    )
    staged_df = make_df(
        "ID int, VERSION int, tier string",
        [(1, 5, "gold"), (3, 6, "basic"), (4, 8, "old")],
    )
    assert collect_sorted(merge_latest(target_df, staged_df, ["id"], ["version"])) == [
        (1, 5, None, "gold"),
        (2, 5, "y", None),
        (3, 6, None, "basic"),
        (4, 9, "z", None),
    ]


def test_min_row_per_key_supports_maps_and_dotted_column_names():
    df = make_df("`a.id` int, seq int", [(1, 2), (1, 1)]).withColumn(
        "b.map", create_map("seq", "seq")
    )
    assert min_row_per_key(df, ["a.id"], ["seq"]).first().asDict() == {
        "a.id": 1,
        "seq": 1,
        "b.map": {1: 1},
    }


def test_rank_versions_breaks_ties_by_arrival_order_and_puts_nulls_last():
    df = make_df(
        "seq bigint, id int, version int",
        [(1, 7, None), (2, 7, 4), (3, 7, 5), (4, 7, 5)],
    )
    ranked_df = rank_versions(df, ["id"], "version", "seq")
    assert collect_sorted(ranked_df, "seq", "version_rank") == [
        (1, 4),
        (2, 3),
        (3, 1),
        (4, 2),
    ]
