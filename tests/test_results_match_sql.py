"""Tests that every query expressible in SQL matches its DuckDB reference result."""

import pytest

from tests.comparison import assert_matches_sql
from tideline.queries import (
    audits,
    audits_sql,
    extracts,
    extracts_sql,
    history,
    history_sql,
    jobs,
    jobs_sql,
    merges,
    merges_sql,
    monitoring,
    monitoring_sql,
    records,
    records_sql,
    schemas,
    schemas_sql,
    streams,
    streams_sql,
)

REFERENCE_SQL = {
    jobs.sync_current: jobs_sql.SYNC_CURRENT,
    jobs.sync_current_twice: jobs_sql.SYNC_CURRENT_TWICE,
    jobs.land_api_pages: jobs_sql.LAND_API_PAGES,
    jobs.sync_insert_only: jobs_sql.SYNC_INSERT_ONLY,
    jobs.sync_tables: jobs_sql.SYNC_TABLES,
    jobs.sync_history: jobs_sql.SYNC_HISTORY,
    jobs.sync_history_entities: jobs_sql.SYNC_HISTORY_ENTITIES,
    jobs.backfill: jobs_sql.BACKFILL,
    jobs.backfill_then_sync: jobs_sql.BACKFILL_THEN_SYNC,
    jobs.replay_current_polls: jobs_sql.REPLAY_CURRENT_POLLS,
    extracts.tenant_list: extracts_sql.TENANT_LIST,
    extracts.tenant_changes: extracts_sql.TENANT_CHANGES,
    extracts.page_requests: extracts_sql.PAGE_REQUESTS,
    extracts.fetch_with_retry: extracts_sql.FETCH_WITH_RETRY,
    extracts.failed_pages: extracts_sql.FAILED_PAGES,
    extracts.rest_full_scan: extracts_sql.REST_FULL_SCAN,
    extracts.rest_incremental_scan: extracts_sql.REST_INCREMENTAL_SCAN,
    extracts.extract_filter: extracts_sql.EXTRACT_FILTER,
    extracts.tenant_filter: extracts_sql.TENANT_FILTER,
    extracts.ordered_pages: extracts_sql.ORDERED_PAGES,
    extracts.offset_limit: extracts_sql.OFFSET_LIMIT,
    records.normalize_records: records_sql.NORMALIZE_RECORDS,
    records.unwrap_envelope: records_sql.UNWRAP_ENVELOPE,
    records.flatten_records: records_sql.FLATTEN_RECORDS,
    records.union_batches: records_sql.UNION_BATCHES,
    records.validate_records: records_sql.VALIDATE_RECORDS,
    records.timestamps_to_strings: records_sql.TIMESTAMPS_TO_STRINGS,
    merges.merge_by_id: merges_sql.MERGE_BY_ID,
    merges.merge_by_tenant_id: merges_sql.MERGE_BY_TENANT_ID,
    merges.merge_by_version: merges_sql.MERGE_BY_VERSION,
    merges.merge_by_tenant_version: merges_sql.MERGE_BY_TENANT_VERSION,
    merges.delete_superseded: merges_sql.DELETE_SUPERSEDED,
    merges.keep_latest: merges_sql.KEEP_LATEST,
    merges.rank_versions: merges_sql.RANK_VERSIONS,
    schemas.catalog_scan: schemas_sql.CATALOG_SCAN,
    schemas.map_column_types: schemas_sql.MAP_COLUMN_TYPES,
    schemas.detect_new_columns: schemas_sql.DETECT_NEW_COLUMNS,
    schemas.resolve_new_columns: schemas_sql.RESOLVE_NEW_COLUMNS,
    schemas.catalog_type_drift: schemas_sql.CATALOG_TYPE_DRIFT,
    schemas.observed_columns: schemas_sql.OBSERVED_COLUMNS,
    schemas.payload_type_drift: schemas_sql.PAYLOAD_TYPE_DRIFT,
    schemas.add_columns: schemas_sql.ADD_COLUMNS,
    schemas.merge_with_new_columns: schemas_sql.MERGE_WITH_NEW_COLUMNS,
    schemas.oversize_values: schemas_sql.OVERSIZE_VALUES,
    history.history_current: history_sql.HISTORY_CURRENT,
    history.history_intervals: history_sql.HISTORY_INTERVALS,
    history.history_snapshots: history_sql.HISTORY_SNAPSHOTS,
    history.history_changes: history_sql.HISTORY_CHANGES,
    history.history_as_of_join: history_sql.HISTORY_AS_OF_JOIN,
    history.history_compact: history_sql.HISTORY_COMPACT,
    history.apply_source_removals: history_sql.APPLY_SOURCE_REMOVALS,
    audits.reconcile_current: audits_sql.RECONCILE_CURRENT,
    audits.repair_current: audits_sql.REPAIR_CURRENT,
    audits.reconcile_tenants: audits_sql.RECONCILE_TENANTS,
    audits.lookback_coverage: audits_sql.LOOKBACK_COVERAGE,
    audits.column_profile: audits_sql.COLUMN_PROFILE,
    audits.duplicate_keys: audits_sql.DUPLICATE_KEYS,
    audits.ambiguous_keys: audits_sql.AMBIGUOUS_KEYS,
    audits.silent_changes: audits_sql.SILENT_CHANGES,
    audits.paging_repeats: audits_sql.PAGING_REPEATS,
    audits.orphan_references: audits_sql.ORPHAN_REFERENCES,
    monitoring.load_report: monitoring_sql.LOAD_REPORT,
    monitoring.batch_sizes: monitoring_sql.BATCH_SIZES,
    monitoring.fetch_time_model: monitoring_sql.FETCH_TIME_MODEL,
    monitoring.poll_overlap: monitoring_sql.POLL_OVERLAP,
    monitoring.tenant_freshness: monitoring_sql.TENANT_FRESHNESS,
    monitoring.lookback_cutoff: monitoring_sql.LOOKBACK_CUTOFF,
    monitoring.tenant_clock_leads: monitoring_sql.TENANT_CLOCK_LEADS,
    monitoring.overtaken_versions: monitoring_sql.OUT_OF_ORDER_VERSIONS,
    monitoring.approx_heavy_tenants: monitoring_sql.EXACT_HEAVY_TENANTS,
    streams.stream_history: streams_sql.STREAM_HISTORY,
    streams.stream_insert_only: streams_sql.STREAM_INSERT_ONLY,
    streams.stream_current: streams_sql.STREAM_CURRENT,
    streams.stream_pages: streams_sql.STREAM_PAGES,
    streams.stream_dedup: streams_sql.STREAM_DEDUP,
    streams.stream_change_feed: streams_sql.STREAM_CHANGE_FEED,
    streams.stream_fetch_health: streams_sql.STREAM_FETCH_HEALTH,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, rough_exports, query):
    assert_matches_sql(query(spark, rough_exports), rough_exports, REFERENCE_SQL[query])


def test_key_range_digests_match_if_and_only_if_rows_match(spark, exports):
    ranges_df = audits.reconcile_key_ranges(spark, exports)
    assert_matches_sql(
        ranges_df.drop("source_digest", "target_digest"),
        exports,
        audits_sql.KEY_RANGE_AGREEMENT,
    )
