"""Plan API requests as a DataFrame and send them from the executors."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    format_string,
    inline,
    lit,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tideline.functions.times import days_before, format_timestamp
from tideline.operators.filters import ExtractMode
from tideline.sources.client import RetryPolicy, Transport, fetch_batches
from tideline.spec import LOOKBACK_DAYS, PAGE_ROWS, TableSpec

# The API's OData request template, and the filter clause for incremental extracts.
PAGE_PATH = (
    "/v2/%s?$filter=APIRemovedDate eq null%s&$orderby=APICreateDate&$skip=%d&$top=%d"
)
RECENT_FILTER = (
    " and (APILastChangeDate ge datetime'%1$s' or APICreateDate ge datetime'%1$s')"
)

ATTEMPT_SCHEMA = "attempt int, requested_at timestamp_ntz, elapsed_ms int, http_status int, body string"


def plan_requests(
    tenants: DataFrame,
    specs: Sequence[TableSpec],
    row_counts: DataFrame | None = None,
    page_rows: int = PAGE_ROWS,
) -> DataFrame:
    """Return the pages to request for each of ``tenants`` (``run_at``, ``tenant``) and each entity.

    By default, only a scan's first page is planned. If ``row_counts`` (``entity``, ``tenant``,
    ``row_count``) gives the size of a full extract, all its pages are planned, including the final
    partial or empty page.
    """
    scans = sorted({(spec.name, _extract_mode(spec).value) for spec in specs})
    entities = array(*[struct(lit(name), lit(mode)) for name, mode in scans])
    scans_df = tenants.select(
        "run_at",
        "tenant",
        inline(entities.cast("array<struct<entity:string,extract_mode:string>>")),
    )
    max_offset = lit(0)
    if row_counts is not None:
        full_extract_counts = row_counts.withColumn(
            "extract_mode", lit(ExtractMode.ALL.value)
        )
        scans_df = scans_df.join(
            full_extract_counts, ["entity", "tenant", "extract_mode"], "left"
        )
        max_offset = coalesce("row_count", max_offset)
    offsets = sequence(lit(0), max_offset.cast("long"), lit(page_rows))
    scan_keys = ["run_at", "extract_mode", "entity", "tenant"]
    return scans_df.select(
        xxhash64(*scan_keys).alias("scan_id"),
        *scan_keys,
        explode(offsets).alias("page_skip"),
        lit(page_rows).alias("page_top"),
    )


def request_path(lookback_days: int = LOOKBACK_DAYS) -> Column:
    """Build the unescaped path and query string for a page. The filter is applied server-side."""
    cutoff = format_timestamp(days_before(col("run_at"), lookback_days), separator="T")
    incremental_filter = when(
        col("extract_mode") == ExtractMode.LATEST.value,
        format_string(RECENT_FILTER, cutoff),
    ).otherwise("")
    return format_string(
        PAGE_PATH, "entity", incremental_filter, "page_skip", "page_top"
    )


def send_requests(
    requests: DataFrame, transport: Transport, policy: RetryPolicy, connections: int
) -> DataFrame:
    """Send each request (``request_path``, ``tenant``) and return one raw response row per attempt.

    Runs one task per connection. Every action on the result resends the requests, so write it to a
    table before doing anything else with it.
    """
    schema = StructType(
        [*requests.drop("request_path").schema, *StructType.fromDDL(ATTEMPT_SCHEMA)]
    )
    fetch = partial(fetch_batches, transport, policy, to_arrow_schema(schema))
    return requests.repartition(connections, "tenant", "request_path").mapInArrow(
        fetch, schema
    )


def _extract_mode(spec: TableSpec) -> ExtractMode:
    return ExtractMode.LATEST if spec.is_incremental else ExtractMode.ALL
