"""Tests for warehouse writes and read isolation."""

from unittest import mock

import pytest
from pyspark.sql.functions import assert_true, col
from pyspark.sql.types import StructType

from tests.support import (
    SimulatedCrash,
    march_datetime,
    make_df,
    collect_sorted,
    simulate_crash,
)
from tideline.errors import SchemaMismatchError
from tideline.plans.loads import compute_batch_scope, insert_new_rows
from tideline.sinks.layout import partition_by_day
from tideline.sinks.warehouse import Warehouse

TIMESTAMP_SCHEMA = "ID int, AT timestamp_ntz"
LIMIT = 64_000


def get_file_paths(warehouse, table, condition="true"):
    return {
        row.file_path
        for row in warehouse.read_with_files(table).filter(condition).collect()
    }


@pytest.mark.parametrize("layout", [None, partition_by_day("AT")])
def test_replace_is_atomic_and_preserves_reader_snapshots(warehouse, layout):
    warehouse.replace(
        "T", make_df(TIMESTAMP_SCHEMA, [(1, march_datetime(1)), (2, None)]), layout
    )
    snapshot_df = warehouse.read("T")
    with pytest.raises(Exception, match="disk full"):
        warehouse.replace(
            "T", snapshot_df.filter(assert_true(col("ID") < 2, "disk full").isNull())
        )
    assert collect_sorted(warehouse.read("T"), "ID") == [(1,), (2,)]

    warehouse.replace("T", snapshot_df.filter("ID = 2"), layout)
    assert collect_sorted(warehouse.read("T")) == [(2, None)]
    assert collect_sorted(snapshot_df, "ID") == [(1,), (2,)]


def test_superseded_files_are_listed_and_not_deleted(spark, warehouse):
    superseded_files = set()
    for version in range(3):
        superseded_files |= get_file_paths(warehouse, "T") if version else set()
        warehouse.replace("T", make_df("ID int", [(version,)]))
    assert {
        row.file_path for row in warehouse.unused_files("T").collect()
    } == superseded_files
    assert len(spark.catalog.listTables(warehouse.database, "t__*")) == 2


@pytest.mark.parametrize("layout", [None, partition_by_day("AT")])
def test_schema_evolution_and_append_do_not_rewrite_files(warehouse, layout):
    warehouse.replace("T", make_df(TIMESTAMP_SCHEMA, [(1, march_datetime(1))]), layout)
    old_files = get_file_paths(warehouse, "T")
    evolved_df = make_df("tier string, id int", [("gold", 2)])
    with pytest.raises(SchemaMismatchError, match="lacks"):
        warehouse.append("T", evolved_df)
    with pytest.raises(SimulatedCrash), simulate_crash("_point_view", "T"):
        warehouse.widen("T", evolved_df.schema)

    assert [field.name for field in warehouse.widen("T", evolved_df.schema)] == ["tier"]
    assert warehouse.widen("T", evolved_df.schema) == []
    warehouse.append("T", evolved_df)
    assert collect_sorted(warehouse.read("T")) == [
        (1, march_datetime(1), None),
        (2, None, "gold"),
    ]
    assert get_file_paths(warehouse, "T", "ID = 1") == old_files


def test_type_conflict_leaves_schema_unchanged(warehouse):
    warehouse.replace("T", make_df("ID int", []))
    with pytest.raises(SchemaMismatchError, match="type conflict"):
        warehouse.widen("T", StructType.fromDDL("NEW int, ID string"))
    assert warehouse.read("T").columns == ["ID"]


def test_rerun_overwrites_only_its_own_side_table_partition(warehouse):
    for load_id, values in [("a", [1]), ("b", [2]), ("c", [3]), ("a", [4]), ("b", [])]:
        warehouse.record(
            "SIDE", make_df("N int", [(value,) for value in values]), load_id
        )
    assert collect_sorted(warehouse.read("SIDE")) == [(3, "c"), (4, "a")]
    assert warehouse.folders("SIDE") == ["a", "c"]


def test_partitions_are_pruned_only_if_match_key_determines_partition(warehouse):
    warehouse.replace(
        "T",
        make_df(TIMESTAMP_SCHEMA, [(1, march_datetime(1)), (2, march_datetime(2))]),
        partition_by_day("AT"),
    )
    staged_df = make_df(TIMESTAMP_SCHEMA, [(1, march_datetime(2)), (3, None)])
    assert compute_batch_scope(warehouse, "T", staged_df, ["ID", "AT"]).folders == [
        "2025-03-02",
        "undated",
    ]
    insert_new_rows(warehouse, "T", staged_df, ["ID"])
    assert collect_sorted(warehouse.read("T")) == [
        (1, march_datetime(1)),
        (2, march_datetime(2)),
        (3, None),
    ]


def test_rows_written_before_crash_are_not_duplicated_on_retry(spark, warehouse):
    warehouse.replace(
        "T", make_df(TIMESTAMP_SCHEMA, [(1, march_datetime(1))]), partition_by_day("AT")
    )
    staged_df = make_df(TIMESTAMP_SCHEMA, [(2, march_datetime(2))])
    insert_new_rows(warehouse, "T", staged_df, ["ID", "AT"])
    # Simulate a crash between writing the files and registering their partition in the catalog.
    backing_table = f"{warehouse.database}.{warehouse.backing_table('T')}"
    spark.sql(
        f"ALTER TABLE {backing_table} DROP PARTITION (CHANGE_DATE = '2025-03-02')"
    )
    restarted_warehouse = Warehouse(spark, warehouse.database, warehouse.location)
    insert_new_rows(restarted_warehouse, "T", staged_df, ["ID", "AT"])
    assert collect_sorted(warehouse.read("T")) == [
        (1, march_datetime(1)),
        (2, march_datetime(2)),
    ]


def test_ids_are_reserved_across_runs_without_rescanning_table(spark, warehouse):
    warehouse.replace(
        "T", make_df(TIMESTAMP_SCHEMA, [(7, march_datetime(1))]), partition_by_day("AT")
    )
    assert warehouse.reserve_ids("T", "ID", 10) == 8
    warehouse.append("T", make_df(TIMESTAMP_SCHEMA, [(8, march_datetime(2))]))
    restarted_warehouse = Warehouse(spark, warehouse.database, warehouse.location)
    with mock.patch.object(Warehouse, "read", side_effect=AssertionError):
        assert [restarted_warehouse.reserve_ids("T", "ID", 10) for _ in range(2)] == [
            18,
            28,
        ]


def test_stage_does_not_overwrite_non_staging_table(warehouse):
    make_df("ID int", [(1,)]).write.saveAsTable(f"{warehouse.database}.THEIRS")
    with pytest.raises(ValueError, match="not a staging table"):
        warehouse.stage("THEIRS", make_df("ID int", []))
    assert collect_sorted(warehouse.read("THEIRS")) == [(1,)]


def test_rejects_unsafe_table_and_database_names(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="only letters"):
        warehouse.replace("../T", make_df("ID int", []))
    with pytest.raises(ValueError, match="only letters"):
        Warehouse(spark, "a`b", str(tmp_path))
