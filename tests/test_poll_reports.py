"""Tests for poll reports, using inputs small enough to verify by hand."""

from tests.support import march_datetime, make_df, collect_sorted
from tideline.audits.integrity import find_ambiguous_keys
from tideline.audits.profile import profile_columns
from tideline.monitoring import polls
from tideline.spec import api_entity

BILLS = api_entity("Bills")


def make_poll_df(*rows):
    """Build a DataFrame for one poll from (tenant, id, created, changed) tuples in arrival order."""
    return make_df(
        "seq bigint, poll_at timestamp_ntz, installationid string, id string, "
        "apicreatedate timestamp_ntz, apilastchangedate timestamp_ntz",
        [(seq, march_datetime(15), *row) for seq, row in enumerate(rows)],
    )


def test_keys_differing_only_by_case_or_surrounding_spaces_are_ambiguous():
    keys = ("a1", "A1", "a1 ", "a1", "a 1", "b", "b", None)
    poll_df = make_poll_df(*[("t", key, None, None) for key in keys])
    assert collect_sorted(find_ambiguous_keys(poll_df, BILLS.keys)) == [
        ("t", "a1", 3, 4)
    ]


def test_clock_skew_is_reported_only_for_changes_after_poll_time():
    tenant_changes = [
        ("fast", march_datetime(15, 7)),
        ("fast", march_datetime(14)),
        ("fast", None),
        ("exact", march_datetime(15)),
    ]
    poll_df = make_poll_df(
        *[(tenant, "1", None, changed_at) for tenant, changed_at in tenant_changes]
    )
    assert collect_sorted(polls.clock_leads(poll_df, BILLS)) == [("fast", 2, 1, 7)]


def test_version_is_out_of_order_only_if_first_seen_after_newer_version():
    poll_df = make_poll_df(
        *[("t", "1", None, march_datetime(day)) for day in (1, 4, 1, 3, 5)]
    )
    out_of_order_df = polls.out_of_order_versions(poll_df, BILLS)
    assert collect_sorted(
        out_of_order_df, "apilastchangedate", "seq", "overtaken_by"
    ) == [(march_datetime(3), 3, march_datetime(4))]


def test_rows_are_counted_relative_to_poll_lookback_cutoff():
    timestamps = [
        (march_datetime(1), march_datetime(13)),
        (march_datetime(13), None),
        (march_datetime(1), march_datetime(12, 23)),
        (None, None),
    ]
    poll_df = make_poll_df(*[("t", "1", *pair) for pair in timestamps])
    assert collect_sorted(polls.lookback_cutoffs(poll_df, BILLS)) == [
        (
            march_datetime(15),
            "2025-03-13 00:00:00",
            "2025-03-13T00:00:00.000000",
            4,
            1,
            2,
        )
    ]


def test_column_profile_distinguishes_similar_values_and_handles_empty_table():
    rows = [
        ("", ["a, b"], 0.0),
        (" ", ["a", "b"], -0.0),
        (None, ["null"], None),
        ("é", [None], 1),
    ]
    df = make_df("Note string, tags array<string>, size double", rows)
    assert collect_sorted(profile_columns(df)) == [
        ("note", 4, 1, 3, 1),
        ("size", 4, 1, 2, None),
        ("tags", 4, 0, 4, None),
    ]
    assert (
        collect_sorted(profile_columns(df.limit(0)), "row_count", "null_count")
        == [(0, 0)] * 3
    )
