"""Extraction queries: tenant discovery, request planning, retries, scans, filters, pagination."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit
from pyspark.sql.types import StructType

from tideline.functions.times import days_before, timestamp_ntz_lit
from tideline.operators import filters, paging
from tideline.operators.filters import ExtractMode
from tideline.operators.records import exact_columns
from tideline.queries.dataset import (
    ENVIRONMENT,
    INVOICES,
    RUN_AT,
    current_tenants,
    read_export,
    write_and_read_back,
)
from tideline.sources import requests, responses, scans, tenants
from tideline.sources.client import RetryPolicy
from tideline.spec import (
    COMMON_API_FIELDS,
    LOOKBACK_DAYS,
    LoadMode,
    entity_specs,
    get_lookback_cutoff,
)

log = logging.getLogger(__name__)


def tenant_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the tenants for each run. Unparseable tenant lists are quarantined and logged."""
    tenant_lists = read_export(spark, sf_dir, "installation_lists")
    quarantine_table = f"UNREADABLE_LISTS_{ENVIRONMENT}"
    if unreadable_count := write_and_read_back(
        quarantine_table, tenants.unreadable_lists(tenant_lists)
    ).count():
        log.warning(
            "%d tenant lists could not be read; they are in %s",
            unreadable_count,
            quarantine_table,
        )
    return tenants.tenant_list(tenant_lists)


def tenant_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return tenants added or removed between consecutive runs. New tenants need a backfill."""
    return tenants.tenant_changes(read_export(spark, sf_dir, "installation_lists"))


def page_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan the latest run's requests, sizing full extracts by each tenant's live invoice count."""
    manifest = read_export(spark, sf_dir, "table_manifest")
    backfill_specs = entity_specs(manifest, LoadMode.INSERT_ONLY)
    entity_names = lit([spec.name for spec in backfill_specs]).cast("array<string>")
    row_counts = (
        read_export(spark, sf_dir, "api_invoices")
        .filter(filters.is_live(INVOICES))
        .groupBy(col("installationid").alias("tenant"))
        .agg(count("*").alias("row_count"))
        .withColumn("entity", explode(entity_names))
    )
    specs = [*entity_specs(manifest, LoadMode.HISTORY), *backfill_specs]
    return requests.plan_requests(
        current_tenants(spark, sf_dir), specs, row_counts
    ).select(
        "entity",
        "tenant",
        "extract_mode",
        "page_skip",
        requests.request_path().alias("request_path"),
    )


def fetch_with_retry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's fetch outcome with up to 7 attempts and exponential backoff from 1s."""
    policy = RetryPolicy(tries=7, first_delay=1, growth=2)
    return scans.fetch_outcomes(read_export(spark, sf_dir, "api_pages"), policy)


def failed_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the retry list of rejected, unparseable or never-requested pages."""
    summaries = responses.summarize_responses(read_export(spark, sf_dir, "api_pages"))
    return write_and_read_back(
        f"FAILED_PAGES_{ENVIRONMENT}", scans.failed_pages(summaries)
    )


def rest_full_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all records read by full scans, numbered within each scan."""
    return _scanned_records(spark, sf_dir, ExtractMode.ALL).select(
        "scan_id",
        "record_no",
        "tenant",
        "id",
        "apicreatedate",
        "apilastchangedate",
        "total",
    )


def rest_incremental_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return live records from incremental scans that fall within their run's lookback window."""
    cutoff = days_before(col("run_at"), LOOKBACK_DAYS)
    return (
        _scanned_records(spark, sf_dir, ExtractMode.LATEST)
        .filter(filters.extract_filter(INVOICES, cutoff))
        .select(
            "scan_id",
            "record_no",
            "run_at",
            "entity",
            "tenant",
            "id",
            "apicreatedate",
            "apilastchangedate",
        )
    )


def extract_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the invoices selected by each extract mode (full and incremental)."""
    invoices = read_export(spark, sf_dir, "api_invoices")
    return filters.rows_by_extract_mode(
        invoices, INVOICES, timestamp_ntz_lit(get_lookback_cutoff(RUN_AT))
    ).select(
        "extract_mode",
        "installationid",
        "id",
        "apicreatedate",
        "apilastchangedate",
        "status",
        "total",
    )


def tenant_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter polled transactions to the tenants currently listed by the API."""
    polls = read_export(spark, sf_dir, "transaction_polls").select(
        "seq", "poll_at", "installationid", "id", "apilastchangedate", "amount"
    )
    return filters.filter_by_tenants(
        polls, "installationid", current_tenants(spark, sf_dir)
    )


def ordered_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and paginate each tenant's live invoices in creation order."""
    order_by = ["apicreatedate", "id", "apilastchangedate"]
    live_invoices = read_export(spark, sf_dir, "api_invoices").filter(
        filters.is_live(INVOICES)
    )
    pages = paging.paginate(
        live_invoices.select("installationid", *order_by), ["installationid"], order_by
    )
    return pages.select(
        "installationid",
        "record_no",
        "page_no",
        "page_rows",
        "id",
        "apicreatedate",
        "apilastchangedate",
    )


def offset_limit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one page of polled transactions in creation order, starting at offset 1,000."""
    polls = read_export(spark, sf_dir, "transaction_polls")
    return paging.offset_limit(polls, ["apicreatedate", "seq"], offset=1_000).select(
        "seq", "record_no", "installationid", "id", "apicreatedate"
    )


def balanced_key_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split claims into 16 id ranges with roughly equal row counts for parallel reads."""
    return paging.balanced_key_ranges(
        read_export(spark, sf_dir, "db_claims"), "id", ranges=16
    )


def _scanned_records(spark: SparkSession, sf_dir: str, mode: ExtractMode) -> DataFrame:
    """Return the records scanned in ``mode`` and store where incomplete scans stopped."""
    pages = read_export(spark, sf_dir, "api_pages").filter(
        col("extract_mode") == mode.value
    )
    scan_result = scans.follow_scans(pages)
    write_and_read_back(f"STOPPED_SCANS_{ENVIRONMENT}", scan_result.stops)
    schema = StructType.fromDDL(f"{COMMON_API_FIELDS}, Total decimal(12,2)")
    return scan_result.records.select("*", *exact_columns(schema))
