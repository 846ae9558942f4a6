"""Tests for physical plan properties that results on small datasets cannot verify."""

import re

import pytest

from tests.support import get_query_plan
from tideline.functions.json_values import END_SENTINEL
from tideline.operators.merge import get_rows_to_insert
from tideline.queries import audits, extracts, history, monitoring, records, schemas
from tideline.queries.dataset import read_export
from tideline.sources.responses import summarize_responses


@pytest.mark.parametrize(
    "query",
    [
        audits.lookback_coverage,
        audits.orphan_references,
        extracts.page_requests,
        history.history_as_of_join,
        monitoring.approx_heavy_tenants,
        monitoring.tenant_freshness,
        records.flatten_records,
        schemas.resolve_new_columns,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(spark, exports, query):
    assert not re.search(
        "Cartesian|NestedLoop|Python|InArrow", get_query_plan(query(spark, exports))
    )


@pytest.mark.parametrize(
    "query",
    [extracts.extract_filter, records.flatten_records, records.timestamps_to_strings],
)
def test_row_level_transformations_do_not_shuffle(spark, exports, query):
    assert "Exchange" not in get_query_plan(query(spark, exports))


@pytest.mark.parametrize(
    "query",
    [
        audits.paging_repeats,
        monitoring.batch_sizes,
        records.flatten_records,
        schemas.observed_columns,
        schemas.payload_type_drift,
    ],
)
def test_response_bodies_are_parsed_once(spark, exports, query):
    plan = get_query_plan(query(spark, exports))
    single_parse_plan = get_query_plan(
        summarize_responses(read_export(spark, exports, "api_pages"))
    )
    assert plan.count(END_SENTINEL) == single_parse_plan.count(END_SENTINEL) > 0


def test_filters_are_pushed_down_to_scan(spark, exports):
    assert "PushedFilters: [IsNull(apiremoveddate)]" in get_query_plan(
        extracts.extract_filter(spark, exports)
    )


def test_small_batch_uses_broadcast_join_and_reads_only_target_key_columns(
    spark, exports
):
    staged_df, target_df = (
        read_export(spark, exports, name) for name in ("db_claims", "wh_claims")
    )
    plan = get_query_plan(
        get_rows_to_insert(staged_df, target_df, ["id", "updated_at"])
    )
    assert "ReadSchema: struct<id:bigint,updated_at:timestamp_ntz>" in plan
    assert "legacy_ref" not in plan
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_large_batch_shuffles_only_when_new_keys_exceed_broadcast_limit(
    spark, exports, either_join
):
    staged_df, target_df = (
        read_export(spark, exports, name) for name in ("db_claims", "wh_claims")
    )
    plan = get_query_plan(
        get_rows_to_insert(staged_df, target_df, ["id", "updated_at"], small=False)
    )
    assert ("Broadcast" in plan) == (either_join == "broadcast")
    assert ("hashpartitioning" in plan) == (either_join == "shuffle")


@pytest.mark.parametrize("query", [extracts.fetch_with_retry, audits.silent_changes])
def test_window_group_limit_is_applied_before_shuffle(spark, exports, query):
    assert re.search(
        r"row_number\(\), \d, Partial", get_query_plan(query(spark, exports))
    )


def test_as_of_join_with_hot_key_does_not_recompute_inputs(spark, rough_exports):
    plan = get_query_plan(history.history_as_of_join(spark, rough_exports))
    assert "_slice" in plan and "Scan parquet" not in plan
