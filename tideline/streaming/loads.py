"""Streaming jobs for the three load modes and for loading raw responses into a history table.

Rows are deduplicated against the target table without a watermark, so late data is never dropped
and reprocessing a batch is idempotent. Polled rows have a unique arrival sequence number, ``seq``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tideline.functions.columns import all_not_null, column
from tideline.operators.latest import earliest_arrival_order, min_row_per_key
from tideline.operators.normalize import normalize, with_warehouse_names
from tideline.plans.loads import merge_staged, upsert_latest
from tideline.plans.response_load import ResponseLoad, create_target
from tideline.plans.targets import ParquetTargets
from tideline.session import cached
from tideline.spec import TableSpec
from tideline.streaming.runner import StreamTarget


def stream_inserts(
    polls: DataFrame, target: StreamTarget, spec: TableSpec
) -> list[StreamingQuery]:
    """Insert the first row received for each version (history mode) or key (insert-only mode).

    Rows with null keys go to ``<target table>_QUARANTINE``.
    """
    warehouse = target.warehouse
    table = spec.target_table(target.environment)
    has_keys = all_not_null(spec.keys)

    def load_batch(batch_df: DataFrame, load_id: str) -> None:
        warehouse.record(f"{table}_QUARANTINE", batch_df.filter(~has_keys), load_id)
        with cached(
            min_row_per_key(batch_df.filter(has_keys), spec.match_keys, ["seq"])
        ) as staged_df:
            merge_staged(warehouse, table, staged_df, spec)

    return [target.start(with_warehouse_names(normalize(polls)), load_batch)]


def stream_current(
    polls: DataFrame,
    target: StreamTarget,
    spec: TableSpec,
    late_columns: Sequence[str] = (),
) -> list[StreamingQuery]:
    """Upsert the latest row for each key.

    Version ties are broken by earliest arrival, unless a later row populates one of
    ``late_columns``, which were added to the source after the version was first polled. Rows with
    null keys go to ``<target table>_QUARANTINE``.
    """
    warehouse = target.warehouse
    table = spec.target_table(target.environment)
    order_by = [
        spec.version,
        *[column(name).isNotNull() for name in late_columns],
        earliest_arrival_order("seq"),
    ]

    def load_batch(batch_df: DataFrame, load_id: str) -> None:
        if spec.evolve and warehouse.exists(table):
            warehouse.widen(table, batch_df.schema)
        if not (null_key_df := batch_df.filter(~all_not_null(spec.keys))).isEmpty():
            warehouse.record(f"{table}_QUARANTINE", null_key_df, load_id)
        upsert_latest(
            warehouse,
            table,
            batch_df.filter(all_not_null(spec.keys)),
            spec.keys,
            order_by,
        )

    return [target.start(with_warehouse_names(normalize(polls)), load_batch)]


def stream_pages(
    responses: DataFrame,
    target: StreamTarget,
    spec: TableSpec,
    file_bytes: int | None = None,
) -> list[StreamingQuery]:
    """Load an entity's raw responses as they land, quarantining invalid responses and records."""
    warehouse = target.warehouse
    environment = target.environment
    targets = ParquetTargets(warehouse, file_bytes)
    create_target(warehouse, spec, environment)

    def load_batch(batch_df: DataFrame, load_id: str) -> None:
        loader = ResponseLoad(
            warehouse, targets, environment, load_id, whole_scans=False
        )
        loader.apply(batch_df, [spec])

    return [target.start(responses.filter(col("entity") == spec.name), load_batch)]
