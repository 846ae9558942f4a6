"""Helpers for building test inputs and inspecting results. The API responses are synthetic."""

from __future__ import annotations

import contextlib
import io
import json
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime
from unittest import mock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tideline.session import create_small_df, unique_suffix
from tideline.sinks.warehouse import Warehouse
from tideline.sources.responses import RESPONSE_SCHEMA

RUN_AT = datetime(2025, 3, 15)


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


def march_datetime(day: int, hour: int = 0) -> datetime:
    """Return a datetime in the same month as ``RUN_AT``."""
    return datetime(2025, 3, day, hour)


def make_df(schema: str, rows: Iterable[tuple]) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return create_small_df(
        SparkSession.active(),
        [dict(zip(columns, row, strict=True)) for row in rows],
        schema,
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples in ascending order, nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows((df.select(*columns) if columns else df).collect())


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextlib.contextmanager
def track_shuffle_rows(spark: SparkSession) -> Iterator[Callable]:
    """Yield a function that counts the shuffle records written by jobs in the ``with`` block."""
    sc = spark.sparkContext
    job_group = unique_suffix()
    tracker = sc.statusTracker()

    def count_shuffle_rows() -> int:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
        # In a long session, Spark evicts skipped stages first, and those wrote no records.
        retained_stage_ids = filter(tracker.getStageInfo, stage_ids)
        attempts = map(sc._jsc.sc().statusStore().lastStageAttempt, retained_stage_ids)
        return sum(attempt.shuffleWriteRecords() for attempt in attempts)

    sc.setJobGroup(job_group, "measured by a test")
    try:
        yield count_shuffle_rows
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def record(
    record_id: object, changed: datetime | None = march_datetime(14), **fields: object
) -> dict:
    return {
        "odata.etag": "tag",
        "InstallationId": "north",
        "Id": record_id,
        "APICreateDate": march_datetime(1).isoformat(),
        "APILastChangeDate": changed and changed.isoformat(),
        **fields,
    }


def make_page_response(*records: object, **overrides: object) -> dict:
    """Build a successful response containing ``records``, then apply column ``overrides``."""
    return {"body": json.dumps({"odata.metadata": "", "value": records}), **overrides}


def responses(*pages: dict) -> DataFrame:
    """Build a DataFrame of landed responses, with IDs assigned from 1 in the given order."""
    defaults = {
        "scan_id": 1,
        "run_at": RUN_AT,
        "extract_mode": "latest",
        "entity": "Bills",
        "tenant": "north",
        "page_skip": 0,
        "page_top": 100,
        "attempt": 1,
        "requested_at": RUN_AT,
        "http_status": 200,
    }
    rows = [
        {"response_id": response_id, **defaults, **page}
        for response_id, page in enumerate(pages, start=1)
    ]
    return create_small_df(SparkSession.active(), rows, RESPONSE_SCHEMA)


@contextlib.contextmanager
def simulate_crash(method_name: str, table: str, after: bool = False) -> Iterator[None]:
    """Raise ``SimulatedCrash`` just before, or ``after``, a warehouse method call for ``table``."""
    original_method = getattr(Warehouse, method_name)

    def call_with_crash(warehouse: Warehouse, name: str, *args, **kwargs):
        if name != table:
            return original_method(warehouse, name, *args, **kwargs)
        if after:
            original_method(warehouse, name, *args, **kwargs)
        raise SimulatedCrash("stopped by the test")

    with mock.patch.object(Warehouse, method_name, call_with_crash):
        yield
