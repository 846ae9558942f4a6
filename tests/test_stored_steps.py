"""Tests for the intermediate tables that queries write, using handwritten exports."""

from datetime import datetime
from unittest.mock import patch

import pytest

from tests.support import (
    SimulatedCrash,
    march_datetime,
    make_df,
    make_page_response,
    record,
    responses,
    collect_sorted,
    simulate_crash,
)
from tideline.queries import extracts, history, jobs, schemas
from tideline.queries.dataset import read_export
from tideline.sinks.warehouse import Warehouse


@pytest.fixture
def run(spark, exports, warehouse, tmp_path):
    """Run a query in ``warehouse`` on the given tables, filling missing columns with nulls."""

    def run_query(query, **tables):
        for name, df in tables.items():
            aligned_df = (
                read_export(spark, exports, name).limit(0).unionByName(df, True)
            )
            aligned_df.write.parquet(str(tmp_path / f"{name}.parquet"))
        with patch.object(Warehouse, "scratch", return_value=warehouse):
            return query(spark, str(tmp_path))

    return run_query


def test_incomplete_scans_are_stored_with_missing_page_offset(run, warehouse):
    pages = [
        make_page_response(record("1"), page_top=1),
        make_page_response(scan_id=2, http_status=500),
        make_page_response(scan_id=3),
    ]
    run(extracts.rest_incremental_scan, api_pages=responses(*pages))
    assert collect_sorted(
        warehouse.read("STOPPED_SCANS_PROD"), "scan_id", "page_skip"
    ) == [(1, 1), (2, 0)]


def test_only_rows_within_column_length_limits_are_staged(run, warehouse):
    catalog_df = make_df(
        "table_catalog string, table_name string, column_name string, character_maximum_length int",
        [("warehouse", "CLAIMS_PROD", "NOTE", 2)],
    )
    claims_df = make_df("id bigint, note string", [(1, "éé"), (2, "abc"), (3, None)])
    run(schemas.oversize_values, column_catalog=catalog_df, db_claims=claims_df)
    assert collect_sorted(warehouse.read("CLAIMS_TEMP_PROD"), "ID", "NOTE") == [
        (1, "éé"),
        (3, None),
    ]
    assert collect_sorted(warehouse.read("CLAIMS_PROD_OVERSIZE"), "ID", "NOTE") == [
        (2, "abc")
    ]


def test_each_snapshot_is_written_to_its_own_partition(run, warehouse):
    versions = [
        ("t", "1", datetime(2025, 1, 9), "open"),
        ("t", "1", datetime(2025, 2, 9), "paid"),
    ]
    schema = "installationid string, id string, apilastchangedate timestamp_ntz, status string"
    run(history.history_snapshots, wh_invoices=make_df(schema, versions))
    snapshot_rows = collect_sorted(
        warehouse.read_with_files("INVOICES_PROD_SNAPSHOTS"), "STATUS", "file_path"
    )
    assert [(status, path.split("/")[-2]) for status, path in snapshot_rows] == [
        ("open", "SNAPSHOT=2025-02-01_00_00_00"),
        ("paid", "SNAPSHOT=2025-03-01_00_00_00"),
    ]


def test_replay_keeps_latest_rows_after_crash(run, warehouse):
    schema = "seq bigint, poll_at timestamp_ntz, id bigint, updated_at timestamp_ntz"
    polls = [
        (1, march_datetime(5), 1, march_datetime(4)),
        (2, march_datetime(6), 1, march_datetime(4)),
        (3, march_datetime(6), 1, march_datetime(3)),
    ]
    with pytest.raises(SimulatedCrash), simulate_crash(
        "replace", "PETS_PROD", after=True
    ):
        run(
            jobs.replay_current_polls,
            pet_polls=make_df(schema, [*polls, (4, march_datetime(6), 2, None)]),
        )
    assert collect_sorted(run(jobs.replay_current_polls), "target_rows") == [(1,), (2,)]
    assert collect_sorted(warehouse.read("PETS_PROD"), "ID", "SEQ") == [(1, 1), (2, 4)]
