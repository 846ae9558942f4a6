"""Fetch from the live API and land every raw response before it is parsed."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    monotonically_increasing_id,
    sequence,
    when,
    xxhash64,
)

from tideline.functions.times import timestamp_ntz_lit
from tideline.session import checkpoint_df, create_small_df
from tideline.sinks.layout import partition_by_day
from tideline.sinks.warehouse import Warehouse
from tideline.sources.client import RetryPolicy, Transport
from tideline.sources.requests import request_path, send_requests
from tideline.sources.responses import PAGE_KEYS, RESPONSE_SCHEMA, summarize_responses
from tideline.sources.scans import failed_pages
from tideline.sources.tenants import tenant_list
from tideline.spec import LOOKBACK_DAYS

log = logging.getLogger(__name__)

TENANT_LIST_PATH = "/InstallationList"
BY_RUN_DAY = partition_by_day("run_at", "RUN_DATE")
SCAN_COLUMNS = ["scan_id", "run_at", "extract_mode", "entity", "tenant", "page_top"]
# monotonically_increasing_id() reserves this many IDs for each task.
IDS_PER_TASK = 1 << 33
WAVE_GROWTH_FACTOR = 4


@dataclass(frozen=True)
class ApiConfig:
    """Transport, retry and concurrency settings for the API.

    ``max_pages_ahead`` limits how many pages of a scan are requested speculatively, before the
    scan's length is known.
    """

    transport: Transport
    policy: RetryPolicy = field(default_factory=RetryPolicy)
    connections: int = 8
    max_pages_ahead: int = 1_024


def land_tenant_list(
    api: ApiConfig,
    warehouse: Warehouse,
    environment: str,
    run_at: datetime,
    path: str = TENANT_LIST_PATH,
) -> DataFrame:
    """Fetch the tenant list, land the responses in ``TENANT_LISTS_<environment>`` and return them.

    Raises if no tenants are listed, since the run would otherwise succeed without loading any data.
    """
    table = f"TENANT_LISTS_{environment}"
    schema = "request_path string, tenant string"
    request_df = create_small_df(warehouse.spark, [{"request_path": path}], schema)
    responses_df = send_requests(
        request_df, api.transport, api.policy, connections=1
    ).select(
        xxhash64("requested_at", "attempt").alias("list_id"),
        timestamp_ntz_lit(run_at).alias("run_at"),
        when(col("http_status") == 200, col("body")).alias("body"),
    )
    warehouse.append(table, responses_df)
    tenant_lists_df = warehouse.read(table).filter(
        col("run_at") == timestamp_ntz_lit(run_at)
    )
    if tenant_list(tenant_lists_df).isEmpty():
        raise RuntimeError(f"the API listed no tenants; its answers are in {table}")
    return tenant_lists_df


def land_pages(
    api: ApiConfig,
    warehouse: Warehouse,
    planned_df: DataFrame,
    environment: str,
    run_at: datetime,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Fetch the planned pages and all subsequent pages into ``API_PAGES_<environment>``.

    Only a partial page marks the end of a scan, and sequential pagination would limit a large tenant
    to one task. Pages are therefore fetched in waves, each landed before the next is planned. A scan
    whose pages were all full requests four times as many in the next wave. A failed page stops only
    its own scan, and a rerun requests only the missing pages. Returns the run's responses.
    """
    table = f"API_PAGES_{environment}"
    if not warehouse.exists(table):
        warehouse.replace(
            table, create_small_df(warehouse.spark, [], RESPONSE_SCHEMA), BY_RUN_DAY
        )
    warehouse.recover(table)

    def read_responses() -> DataFrame:
        return read_landed_pages(warehouse, environment, run_at)

    summaries_df = checkpoint_df(
        summarize_responses(read_responses()).filter(col("element_count").isNotNull())
    )
    planned_df = checkpoint_df(planned_df.select(*SCAN_COLUMNS, "page_skip"))
    pages_ahead = 1
    while not (
        wave_df := checkpoint_df(_plan_next_wave(planned_df, summaries_df, pages_ahead))
    ).isEmpty():
        requests_df = wave_df.withColumn("request_path", request_path(lookback_days))
        responses_df = send_requests(
            requests_df, api.transport, api.policy, api.connections
        )
        first_id = warehouse.reserve_ids(
            table, "response_id", api.connections * IDS_PER_TASK
        )
        response_id = first_id + monotonically_increasing_id()
        warehouse.append(
            table, responses_df.withColumn("response_id", response_id), rebalance=False
        )
        log.info("landed a wave of up to %d pages per scan in %s", pages_ahead, table)
        new_summaries_df = summarize_responses(
            read_responses().filter(col("response_id") >= first_id)
        )
        summaries_df = checkpoint_df(summaries_df.union(new_summaries_df))
        pages_ahead = min(WAVE_GROWTH_FACTOR * pages_ahead, api.max_pages_ahead)
    if failed_count := failed_pages(summaries_df).filter(col("responses") > 0).count():
        log.warning(
            "%d pages failed; repeat the run of %s to ask again", failed_count, run_at
        )
    return read_responses()


def read_landed_pages(
    warehouse: Warehouse, environment: str, run_at: datetime
) -> DataFrame:
    """Read the responses that :func:`land_pages` stored for one run."""
    partition_df = warehouse.read(
        f"API_PAGES_{environment}", [run_at.date().isoformat()]
    )
    return partition_df.filter(col("run_at") == timestamp_ntz_lit(run_at))


def _plan_next_wave(
    planned_df: DataFrame, summaries_df: DataFrame, pages_ahead: int
) -> DataFrame:
    """Return the pages to request next, given summaries of the responses so far.

    Candidates are the planned pages, the page after each full page, and ``pages_ahead`` more for each
    active scan. Pages already fetched, or beyond a partial or failed page, are excluded.
    """
    is_full = col("element_count").eqNullSafe(col("page_top"))
    pages_df = summaries_df.groupBy(*SCAN_COLUMNS, "page_skip").agg(
        bool_or(is_full).alias("full")
    )
    scans_df = pages_df.groupBy(*SCAN_COLUMNS).agg(
        F.max("page_skip").alias("page_skip"),
        F.min(when(~col("full"), col("page_skip"))).alias("stop"),
    )
    return (
        planned_df.union(_pages_after(pages_df.filter(col("full")), 1))
        .union(_pages_after(scans_df.filter(col("stop").isNull()), pages_ahead))
        .join(pages_df, PAGE_KEYS, "left_anti")
        .join(scans_df.select("scan_id", "stop"), "scan_id", "left")
        .filter(col("stop").isNull() | (col("page_skip") < col("stop")))
        .drop("stop")
        .distinct()
    )


def _pages_after(pages_df: DataFrame, num_pages: int) -> DataFrame:
    page_size = col("page_top").cast("long")
    offsets = sequence(
        col("page_skip") + page_size,
        col("page_skip") + page_size * num_pages,
        page_size,
    )
    return pages_df.select(*SCAN_COLUMNS, explode(offsets).alias("page_skip"))
