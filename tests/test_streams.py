"""Tests that streams resume from checkpoints and process redelivered batches idempotently."""

import re
from datetime import timedelta
from functools import partial
from unittest.mock import Mock, patch

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    RUN_AT,
    march_datetime,
    make_df,
    make_page_response,
    record,
    responses,
    collect_sorted,
    simulate_crash,
)
from tideline.spec import api_entity, database_table
from tideline.streaming import feeds, health, loads
from tideline.streaming.runner import StreamTarget, await_all, split_ordered_batches

POLL_SCHEMA = (
    "seq bigint, poll_at timestamp_ntz, id int, updated_at timestamp_ntz, note string"
)
BILLS = database_table("Bills", "history")
TABLE = "BILLS_TEST"
FEED_TABLE = f"{TABLE}_FEED"
VERSIONS_TABLE = f"{TABLE}_VERSIONS"
HEALTH_TABLE = "FETCH_HEALTH_TEST"


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Land a batch and run a job on it. If ``crash_after`` is set, crash the job once and restart it."""
    input_path = str(tmp_path / "inbox")
    target = StreamTarget(warehouse, "TEST", str(tmp_path / "checkpoint"))

    def run_job(job, schema):
        queries = job(spark.readStream.schema(schema).parquet(input_path), target)
        await_all(queries)
        return queries

    def land_and_run(job, batch, crash_after=None, table=TABLE):
        batch = make_df(POLL_SCHEMA, batch) if isinstance(batch, list) else batch
        batch.write.mode("append").parquet(input_path)
        if crash_after:
            crash = simulate_crash(crash_after, table, after=True)
            with crash, pytest.raises(StreamingQueryException, match="stopped"):
                run_job(job, batch.schema)
        return run_job(job, batch.schema)

    return land_and_run


def test_history_keeps_first_arrival_of_each_version_including_late_data(
    deliver, warehouse
):
    job = partial(loads.stream_inserts, spec=BILLS)
    deliver(
        job,
        [
            (2, RUN_AT, 1, march_datetime(14), "copy"),
            (1, RUN_AT, 1, march_datetime(14), "first"),
            (3, RUN_AT, 1, None, "undated"),
        ],
    )
    second_batch = [
        (4, RUN_AT, 1, None, "copy"),
        (5, RUN_AT, 1, march_datetime(1), "late"),
        (6, RUN_AT, None, None, "keyless"),
    ]
    deliver(job, second_batch, crash_after="append")
    assert collect_sorted(warehouse.read(TABLE), "NOTE") == [
        ("first",),
        ("late",),
        ("undated",),
    ]
    assert collect_sorted(warehouse.read(f"{TABLE}_QUARANTINE"), "NOTE") == [
        ("keyless",)
    ]


def test_current_table_ignores_stale_versions_and_backfills_late_column(
    deliver, warehouse
):
    job = partial(loads.stream_current, spec=BILLS, late_columns=["note"])
    deliver(
        job,
        [
            (1, RUN_AT, 1, march_datetime(5), None),
            (2, RUN_AT, 2, march_datetime(5), "kept"),
        ],
    )
    second_batch = [
        (3, RUN_AT, 1, march_datetime(5), "filled"),
        (4, RUN_AT, 2, march_datetime(5), "edited"),
        (5, RUN_AT, 2, march_datetime(4), "old"),
    ]
    deliver(job, second_batch, crash_after="overlay")
    assert collect_sorted(warehouse.read(TABLE), "ID", "NOTE") == [
        (1, "filled"),
        (2, "kept"),
    ]
    assert collect_sorted(warehouse.read(warehouse.changes_table(TABLE)), "ID") == [
        (1,)
    ]


def test_insert_only_keeps_first_versions_across_a_restart(deliver, warehouse):
    job = partial(loads.stream_inserts, spec=database_table("Bills", "insert_only"))
    deliver(job, [(1, RUN_AT, 1, march_datetime(5), "first")])
    second_batch = [
        (2, RUN_AT, 1, march_datetime(6), ""),
        (3, RUN_AT, 2, None, "new"),
        (4, RUN_AT, 2, None, ""),
    ]
    deliver(job, second_batch, crash_after="append")
    assert collect_sorted(warehouse.read(TABLE), "ID", "NOTE") == [
        (1, "first"),
        (2, "new"),
    ]


@pytest.mark.parametrize(
    "job", [loads.stream_inserts, partial(feeds.stream_change_feed, values=["note"])]
)
def test_per_batch_cost_does_not_grow_with_batch_count(spark, warehouse, job):
    target = Mock(warehouse=warehouse, environment="TEST")
    statements_by_batch = []
    for batch_id in range(6):
        job(
            make_df(
                POLL_SCHEMA, [(batch_id, RUN_AT, 1, march_datetime(batch_id + 1), "")]
            ),
            target,
            BILLS,
        )
        batch_df, load_batch = target.start.call_args.args
        with (
            patch.object(spark, "sql", wraps=spark.sql) as sql_spy,
            patch.object(warehouse, "read", wraps=warehouse.read) as read_spy,
        ):
            load_batch(batch_df, f"batch_{batch_id}")
        statements_by_batch.append([call.args[0] for call in sql_spy.call_args_list])
        feed_read_args = [
            call.args[1:]
            for call in read_spy.call_args_list
            if call.args[0] == FEED_TABLE
        ]
        assert [partitions for partitions in feed_read_args if partitions] in (
            [],
            [([f"batch_{batch_id}"],)],
        )
    assert len(statements_by_batch[3]) == len(statements_by_batch[5])
    assert not re.search("RECOVER|QUARANTINE.* ADD", "\n".join(statements_by_batch[5]))


def test_change_feed_emits_each_change_once_with_previous_values(deliver, warehouse):
    job = partial(feeds.stream_change_feed, spec=BILLS, values=["note"])
    first_batch = [(1, RUN_AT, 1, None, "a"), (2, RUN_AT, 1, None, "repeat")]
    deliver(job, first_batch, crash_after="record", table=FEED_TABLE)
    second_batch = [
        (3, RUN_AT, 1, march_datetime(2), "b"),
        (4, RUN_AT, 1, march_datetime(1), "old"),
        (5, RUN_AT, 1, march_datetime(3), "c"),
    ]
    deliver(job, second_batch, crash_after="overlay", table=f"{FEED_TABLE}_STATE")
    assert collect_sorted(
        warehouse.read(FEED_TABLE), "seq", "change_kind", "previous_note", "note"
    ) == [
        (1, "insert", None, "a"),
        (3, "update", "a", "b"),
        (5, "update", "b", "c"),
    ]


def test_dedup_excludes_clock_skewed_rows_accepts_rows_at_cutoff_and_evicts_state(
    deliver, warehouse
):
    job = partial(feeds.stream_dedup, spec=BILLS)
    deliver(
        job,
        [
            (1, march_datetime(5), 1, march_datetime(5), ""),
            (2, march_datetime(5), 1, march_datetime(5), ""),
            (3, march_datetime(5), 2, march_datetime(25), "fast"),
        ],
    )
    before_cutoff = march_datetime(3) - timedelta(microseconds=1)
    second_batch = [
        (4, march_datetime(5), 1, march_datetime(5), ""),
        (5, march_datetime(5), 3, march_datetime(3), ""),
        (6, march_datetime(5), 4, before_cutoff, "late"),
    ]
    deliver(job, second_batch, crash_after="record", table=VERSIONS_TABLE)
    versions_query, _ = deliver(
        job, [(7, march_datetime(20), 5, march_datetime(20), "")]
    )

    assert collect_sorted(warehouse.read(VERSIONS_TABLE), "ID") == [(1,), (3,), (5,)]
    assert collect_sorted(warehouse.read(f"{TABLE}_SET_ASIDE"), "note") == [
        ("fast",),
        ("late",),
    ]
    assert versions_query.lastProgress["stateOperators"][0]["numRowsTotal"] == 1


def test_redelivered_pages_do_not_create_duplicates_in_any_table(deliver, warehouse):
    job = partial(loads.stream_pages, spec=api_entity("Bills"))
    pages = [
        make_page_response(record("1"), record(None)),
        make_page_response(scan_id=2, http_status=503),
        make_page_response(record("2"), entity="Other"),
    ]
    deliver(job, responses(*pages), crash_after="append")
    tables = [TABLE, "QUARANTINE_TEST", "FAILED_RESPONSES_TEST"]
    assert [warehouse.read(table).count() for table in tables] == [1, 1, 1]


@pytest.mark.parametrize("last_of_first_batch", [1, 2, 4])
def test_failed_responses_do_not_depend_on_batching(
    deliver, warehouse, last_of_first_batch
):
    responses_df = responses(
        make_page_response(record("1"), page_top=1),
        make_page_response(page_skip=1, http_status=503),
        make_page_response(page_skip=1, attempt=2),
        {"scan_id": 2, "body": "<html>"},
    )
    for operator in ("<=", ">"):
        batch_df = responses_df.filter(f"response_id {operator} {last_of_first_batch}")
        deliver(partial(loads.stream_pages, spec=api_entity("Bills")), batch_df)
    failures_df = warehouse.read("FAILED_RESPONSES_TEST")
    assert collect_sorted(failures_df, "response_id", "reason") == [
        (2, "refused"),
        (4, "unreadable"),
    ]


def test_health_totals_include_late_arriving_responses(deliver, warehouse):
    deliver(
        health.stream_fetch_health,
        responses(
            {"requested_at": march_datetime(1), "body": "é"},
            {"requested_at": march_datetime(20)},
        ),
    )
    late_response = {
        "requested_at": march_datetime(1) + timedelta(minutes=9),
        "http_status": None,
        "attempt": 2,
    }
    deliver(
        health.stream_fetch_health,
        responses(late_response),
        crash_after="overlay",
        table=HEALTH_TABLE,
    )
    assert collect_sorted(
        warehouse.read(HEALTH_TABLE).drop(health.LOAD_ID, health.REVISION)
    ) == [
        (march_datetime(1), "Bills", 2, 1, 1, 2, None),
        (march_datetime(20), "Bills", 1, 0, 0, 0, None),
    ]


def test_health_stream_is_stateless_and_recomputes_totals_with_new_checkpoint(
    spark, warehouse, tmp_path
):
    responses_df = responses({"elapsed_ms": 5}, {"elapsed_ms": 9})
    responses_df.coalesce(1).write.option("maxRecordsPerFile", 1).parquet(
        str(tmp_path / "inbox")
    )
    reader = spark.readStream.schema(responses_df.schema).option(
        "maxFilesPerTrigger", 1
    )
    for checkpoint in ("first", "second"):
        target = StreamTarget(warehouse, "TEST", str(tmp_path / checkpoint))
        (query,) = health.stream_fetch_health(
            reader.parquet(str(tmp_path / "inbox")), target
        )
        await_all([query])
        assert query.lastProgress.batchId == 1 and not query.lastProgress.stateOperators
        assert collect_sorted(
            warehouse.read(HEALTH_TABLE), "responses", "slowest_ms"
        ) == [(2, 9)]


def test_replayed_batches_are_in_order_and_complete(spark):
    batches = [
        collect_sorted(batch_df)
        for batch_df in split_ordered_batches(spark.range(1_000), "id", 4)
    ]
    assert len(batches) == 4
    assert sum(batches, []) == collect_sorted(spark.range(1_000))
