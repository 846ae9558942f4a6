"""Test that audits distinguish values that a naive comparison would treat as equal."""

from datetime import timedelta

from tests.support import RUN_AT, march_datetime, make_df, collect_sorted
from tideline.audits.integrity import find_duplicate_keys, find_unversioned_changes
from tideline.audits.profile import profile_columns
from tideline.audits.reconcile import compute_lookback_coverage, reconcile_key_ranges
from tideline.spec import database_table


def test_digests_ignore_only_row_order():
    schema = "id bigint, a string, b string"
    common_rows = [(-1, "x", "y"), (-10, None, "")]
    source = [
        *common_rows,
        (0, None, "x"),
        (10, "", None),
        (20, "x", "x"),
        (30, "ab", "c"),
        (40, "", ""),
    ]
    target = [
        *common_rows[::-1],
        (0, "x", None),
        (10, None, None),
        *[(20, "x", "x")] * 3,
        (30, "a", "bc"),
    ]
    ranges_df = reconcile_key_ranges(
        make_df(schema, source), make_df(schema, target), "id", ["a", "b"], 10
    )
    assert collect_sorted(ranges_df.filter("in_sync"), "range_start") == [(-10,)]
    assert collect_sorted(
        ranges_df.filter("target_digest IS NULL"), "range_start", "target_rows"
    ) == [(40, 0)]


def test_variants_differ_by_array_order_nulls_and_microseconds():
    later = march_datetime(1) + timedelta(microseconds=1)
    arrays = [
        None,
        [],
        [None],
        [march_datetime(1)],
        [later],
        [None, later],
        [later, None],
        [later, None],
    ]
    df = make_df(
        "id int, times array<timestamp_ntz>",
        [(1, times) for times in arrays] + [(None, None)],
    )
    assert collect_sorted(find_duplicate_keys(df, ["id"])) == [
        (None, 1, 1, True),
        (1, 8, 7, False),
    ]


def test_unversioned_change_is_detected_at_first_differing_poll():
    items = [None, None, {"code": None}, {"code": "x"}, None]
    polls_df = make_df(
        "seq int, poll_at timestamp_ntz, id int, updated_at timestamp_ntz, "
        "item struct<code string>",
        [
            (seq, march_datetime(seq), 1, None, item)
            for seq, item in enumerate(items, start=1)
        ],
    )
    changes_df = find_unversioned_changes(polls_df, database_table("T"), ["item"])
    assert collect_sorted(changes_df, "sightings", "variants", "noticed_at") == [
        (5, 3, march_datetime(3))
    ]


def test_empty_tables_produce_report_rows():
    empty_df = make_df(
        "id int, inserted_at timestamp_ntz, updated_at timestamp_ntz", []
    )
    assert collect_sorted(profile_columns(empty_df.select("id"))) == [
        ("id", 0, 0, 0, None)
    ]
    coverage_df = compute_lookback_coverage(
        empty_df, empty_df, database_table("T"), RUN_AT, max_days=2
    )
    assert collect_sorted(coverage_df) == [(1, 0, 0, 0), (2, 0, 0, 0)]
