"""Streaming health metrics for a running extract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from tideline.monitoring.fetches import fetch_health
from tideline.operators.joins import semi_join
from tideline.plans.loads import compute_batch_scope, upsert_latest
from tideline.session import checkpoint_df
from tideline.sinks.layout import partition_by_month
from tideline.streaming.runner import StreamTarget, get_load_id_prefix

GROUP_KEYS = ("window_start", "entity")
# The batch that last updated a row, and the number of earlier batches that wrote to it.
LOAD_ID, REVISION = "_load_id", "_revision"
METRIC_AGGREGATIONS = {
    "responses": F.sum,
    "failures": F.sum,
    "retries": F.sum,
    "body_bytes": F.sum,
    "slowest_ms": F.max,
}


def stream_fetch_health(
    responses: DataFrame, target: StreamTarget, window: str = "10 minutes"
) -> list[StreamingQuery]:
    """Maintain running totals per entity and time window in ``FETCH_HEALTH_<environment>``.

    Each batch is merged into the stored totals of the affected windows, so late responses are never
    dropped and there is no streaming state to grow over time.
    """
    warehouse = target.warehouse
    table = f"FETCH_HEALTH_{target.environment}"
    layout = partition_by_month("window_start", "WINDOW_MONTH")

    def load_batch(batch_df: DataFrame, load_id: str) -> None:
        audit_columns = {LOAD_ID: lit(load_id), REVISION: lit(0).cast("long")}
        totals = checkpoint_df(
            fetch_health(batch_df, window).withColumns(audit_columns)
        )
        if warehouse.exists(table) and (
            scope := compute_batch_scope(warehouse, table, totals, GROUP_KEYS)
        ):
            warehouse.show_changes(table)
            existing_totals = warehouse.read(table, scope.folders)
            existing_totals = semi_join(
                existing_totals, totals.select(*GROUP_KEYS), small=scope.small
            )
            totals = checkpoint_df(
                _merge_window_totals(existing_totals, totals, load_id)
            )
        upsert_latest(warehouse, table, totals, GROUP_KEYS, [REVISION], layout)

    return [target.start(responses, load_batch)]


def _merge_window_totals(
    existing_totals: DataFrame, batch_totals: DataFrame, load_id: str
) -> DataFrame:
    """Merge existing and batch totals, skipping windows that already include this batch.

    A stream with a new checkpoint reprocesses all input, so totals written under another checkpoint
    are ignored.
    """
    is_same_stream = col(LOAD_ID).startswith(get_load_id_prefix(load_id))
    agg_exprs = [
        agg_fn(when(is_same_stream, col(name))).alias(name)
        for name, agg_fn in METRIC_AGGREGATIONS.items()
    ]
    return (
        existing_totals.unionByName(batch_totals)
        .groupBy(*GROUP_KEYS)
        .agg(
            *agg_exprs,
            lit(load_id).alias(LOAD_ID),
            (F.max(REVISION) + 1).alias(REVISION),
            count_if(col(LOAD_ID) == load_id).alias("deliveries"),
        )
        .filter(col("deliveries") == 1)
        .drop("deliveries")
    )
