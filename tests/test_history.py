"""Tests for history views and target table maintenance jobs."""

import pytest

from tests.support import (
    SimulatedCrash,
    march_datetime,
    make_df,
    collect_sorted,
    simulate_crash,
)
from tideline.operators.history import History
from tideline.plans.maintenance import (
    apply_source_removals,
    compact_history,
    repair_current,
)
from tideline.spec import api_entity, database_table

BILLS = api_entity("Bills")
HISTORY_SCHEMA = (
    "INSTALLATIONID string, ID string, APILASTCHANGEDATE timestamp_ntz, TOTAL int"
)


@pytest.fixture
def history():
    rows = [
        (1, None, "a"),
        (1, march_datetime(2), None),
        (1, march_datetime(2), "b"),
        (1, march_datetime(4), None),
        (None, march_datetime(1), "x"),
    ]
    return History(
        make_df("id int, at timestamp_ntz, state string", rows), ["id"], "at", ["state"]
    )


def test_intervals_start_with_null_timestamp_version_and_are_contiguous(history):
    assert collect_sorted(history.intervals()) == [
        (1, 1, None, march_datetime(2), False, "a"),
        (1, 2, march_datetime(2), march_datetime(4), False, "b"),
        (1, 3, march_datetime(4), None, True, None),
    ]
    assert collect_sorted(history.current()) == [
        (1, march_datetime(4), None, 3, march_datetime(2))
    ]


def test_changes_include_updates_to_null(history):
    assert collect_sorted(history.changes()) == [
        (1, march_datetime(2), "state", "a", "b"),
        (1, march_datetime(4), "state", "b", None),
    ]


def test_snapshot_time_is_inclusive_and_null_timestamps_are_excluded(history):
    assert collect_sorted(
        history.snapshots([march_datetime(2), march_datetime(1)])
    ) == [(march_datetime(2), 1, march_datetime(2), "b")]


def test_as_of_join_matches_latest_version_at_or_before_event_time(history):
    events = [
        (None, march_datetime(3)),
        (1, None),
        (1, march_datetime(1)),
        (1, march_datetime(2)),
        (1, march_datetime(2)),
        (1, march_datetime(9)),
        (2, march_datetime(9)),
    ]
    joined_df = history.as_of(
        make_df("bill int, time timestamp_ntz", events),
        ["bill"],
        "time",
        {"at": "since"},
    )
    assert [row[-1] for row in collect_sorted(joined_df)] == [
        None,
        None,
        None,
        march_datetime(2),
        march_datetime(2),
        march_datetime(4),
        None,
    ]


def test_compaction_is_crash_safe_and_idempotent(warehouse):
    rows = [
        ("t", "1", march_datetime(1), 1),
        ("t", "1", march_datetime(1), 2),
        ("t", "1", None, 3),
        ("t", None, march_datetime(1), 4),
    ]
    warehouse.replace("T", make_df(HISTORY_SCHEMA, rows))
    with pytest.raises(SimulatedCrash), simulate_crash("_point_view", "T"):
        compact_history(warehouse, "T", BILLS)
    assert warehouse.read("T").count() == 4

    assert collect_sorted(
        compact_history(warehouse, "T", BILLS), "TOTAL", "copies"
    ) == [(2, 2), (3, 1)]
    assert collect_sorted(
        compact_history(warehouse, "T", BILLS), "TOTAL", "copies"
    ) == [(2, 1), (3, 1)]
    assert collect_sorted(warehouse.read("T_QUARANTINE"), "TOTAL") == [(4,)]
    assert collect_sorted(warehouse.read_with_files("T"), "CHANGE_MONTH") == [
        ("2025-03",),
        ("undated",),
    ]


def test_repair_is_atomic_and_preserves_target_only_columns(warehouse):
    target_rows = [
        (None, 1, "a"),
        (1, 1, "b"),
        (2, 9, "c"),
        (3, 1, "d"),
        (3, 1, "d"),
        (4, 1, "e"),
    ]
    warehouse.replace(
        "T", make_df("ID int, UPDATED_AT int, LEGACY string", target_rows)
    )
    source_df = make_df("id int, updated_at int", [(1, 1), (2, 1), (3, 1), (5, 1)])
    spec = database_table("T")
    with pytest.raises(SimulatedCrash), simulate_crash("_point_view", "T"):
        repair_current(warehouse, "T", source_df, spec)
    assert collect_sorted(warehouse.read("T")) == target_rows

    repairs_df = repair_current(warehouse, "T", source_df, spec)
    assert collect_sorted(repairs_df, "ID", "repair") == [
        (2, "update"),
        (3, "update"),
        (4, "delete"),
        (5, "insert"),
    ]
    assert collect_sorted(warehouse.read("T")) == [
        (1, 1, "b"),
        (2, 1, "c"),
        (3, 1, "d"),
        (5, 1, None),
    ]
    assert repair_current(warehouse, "T", source_df, spec).isEmpty()
    assert collect_sorted(warehouse.read("T_QUARANTINE"), "LEGACY") == [("a",)]


def test_source_removals_write_tombstones_once_and_preserve_history(warehouse):
    warehouse.replace(
        "T",
        make_df(
            HISTORY_SCHEMA,
            [
                ("t", key, march_datetime(1), 0)
                for key in ("kept", "soft", "hard", None)
            ],
        ),
    )
    export_df = make_df(
        f"{HISTORY_SCHEMA}, APIREMOVEDDATE timestamp_ntz",
        [
            ("t", "kept", None, 0, None),
            ("t", "soft", None, 0, march_datetime(3)),
            ("t", "unheld", None, 0, march_datetime(3)),
        ],
    )
    for _ in range(2):
        tombstones_df = apply_source_removals(warehouse, "T", export_df, BILLS)
    assert collect_sorted(tombstones_df, "ID", "reason") == [
        ("hard", "vanished"),
        ("soft", "removed"),
    ]
    assert collect_sorted(warehouse.read("T_LIVE"), "ID") == [(None,), ("kept",)]
    assert warehouse.read("T").count() == 4
