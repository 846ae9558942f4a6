"""Tests that upserts into current tables are atomic and that their cost scales with batch size."""

from random import Random

import pytest
from pyspark.sql.functions import expr

from tests.support import (
    SimulatedCrash,
    make_df,
    collect_sorted,
    track_shuffle_rows,
    simulate_crash,
)
from tideline.plans import compaction
from tideline.plans.loads import upsert_latest
from tideline.sinks.layout import partition_by_key

VERSION_SCHEMA = "ID bigint, VERSION int"


def upsert(warehouse, rows, layout=None):
    rows = make_df(VERSION_SCHEMA, rows) if isinstance(rows, list) else rows
    return upsert_latest(warehouse, "T", rows, ["ID"], ["VERSION"], layout)


def get_file_paths(warehouse, condition="true"):
    return {
        row.file_path
        for row in warehouse.read_with_files("T").filter(condition).collect()
    }


def test_sparse_upsert_writes_and_shuffles_only_affected_rows(spark, warehouse):
    upsert(warehouse, spark.range(50_000).selectExpr("id AS ID", "1 AS VERSION"))
    original_files = get_file_paths(warehouse, "ID % 1000 = 0")
    for run in (1, 2):
        with track_shuffle_rows(spark) as get_shuffle_rows:
            upsert(warehouse, [(key * 499 + run, key % 2 + 1) for key in range(100)])
        assert warehouse.read(warehouse.changes_table("T")).count() == 50 * run
        assert 0 < get_shuffle_rows() < 500
    assert get_file_paths(warehouse, "ID % 1000 = 0") == original_files
    assert collect_sorted(warehouse.read("T").groupBy("VERSION").count()) == [
        (1, 49_900),
        (2, 100),
    ]
    assert warehouse.unused_files("T").isEmpty()


def test_upsert_is_atomic_and_idempotent(warehouse, either_join):
    old_rows = [(None, 1), (1, 1), (3, 5), (11, 1)]
    new_rows = [(1, 2), (3, 2), (11, 2), (25, 2)]
    upsert(
        warehouse,
        old_rows,
        partition_by_key(make_df(VERSION_SCHEMA, old_rows), ["ID"], rows_per_range=2),
    )
    with pytest.raises(SimulatedCrash), simulate_crash("_point_view", "T"):
        upsert(warehouse, new_rows)
    assert collect_sorted(warehouse.read("T")) == old_rows
    assert upsert(warehouse, new_rows).isEmpty()
    assert collect_sorted(warehouse.read("T")) == [
        (None, 1),
        (1, 2),
        (3, 5),
        (11, 2),
        (25, 2),
    ]


def test_staged_row_wins_version_tie_only_when_backfilling_new_column(warehouse):
    upsert(warehouse, [(1, 1)])
    upsert(warehouse, [(2, 1), (3, 1)])
    for tier in ("gold", "ignored"):
        evolved_df = make_df(
            f"{VERSION_SCHEMA}, TIER string", [(1, 1, tier), (2, 1, tier)]
        )
        warehouse.widen("T", evolved_df.schema)
        upsert(warehouse, evolved_df)
        assert collect_sorted(warehouse.read("T")) == [
            (1, 1, "gold"),
            (2, 1, "gold"),
            (3, 1, None),
        ]


def test_compaction_rewrites_only_hot_ranges_and_is_crash_safe(warehouse, monkeypatch):
    monkeypatch.setattr(compaction, "FAN_IN", 2)
    expected = dict.fromkeys(range(100), 0)
    rng = Random(1)
    initial_df = make_df(VERSION_SCHEMA, expected.items())
    upsert(
        warehouse, initial_df, partition_by_key(initial_df, ["ID"], rows_per_range=50)
    )
    cold_files = get_file_paths(warehouse, "ID < 50")
    hot_files = get_file_paths(warehouse, "ID >= 50")
    for version in range(1, 5):
        batch = [
            (key, version) for key in [version % 3, *rng.sample(range(50, 110), 8)]
        ]
        expected.update(batch)
        if version == 2:
            with pytest.raises(SimulatedCrash), simulate_crash(
                "replace_folders", "T", after=True
            ):
                upsert(warehouse, batch)
        else:
            upsert(warehouse, batch)
        assert collect_sorted(warehouse.read("T")) == sorted(expected.items())
    assert collect_sorted(warehouse.read(warehouse.changes_table("T")), "ID") == [
        (0,),
        (1,),
        (2,),
    ]
    assert warehouse.folders(warehouse.changes_table("T")) == ["4"]
    assert (
        get_file_paths(warehouse) >= cold_files
        and not get_file_paths(warehouse) & hot_files
    )


def test_oversized_key_range_triggers_repartitioning(warehouse, monkeypatch):
    monkeypatch.setattr(compaction, "FAN_IN", 2)
    monkeypatch.setattr(compaction, "ROWS_PER_RANGE", 1)
    for key in range(3):
        upsert(warehouse, [(key, 1)])
    assert not warehouse.exists(warehouse.changes_table("T"))
    assert collect_sorted(warehouse.read("T")) == [(0, 1), (1, 1), (2, 1)]


@pytest.mark.parametrize("keys", [["ID"], ["TENANT", "ID"]])
def test_key_partitions_are_balanced_with_sparse_keys_and_single_tenant(spark, keys):
    df = spark.range(4_000).selectExpr("id * id * id AS ID", "'north' AS TENANT")
    sizes_df = df.groupBy(
        expr(partition_by_key(df, keys, rows_per_range=800).expression)
    ).count()
    assert [count for _, count in sizes_df.collect()] == pytest.approx(
        [800] * 5, rel=0.1
    )
