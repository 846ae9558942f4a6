"""Merge staged rows into a target table using one of the three load modes."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit
from pyspark.sql.types import StructType

from tideline.functions.columns import columns
from tideline.functions.rows import estimate_row_bytes
from tideline.operators.joins import (
    anti_join,
    broadcast_limit,
    fits_broadcast,
    semi_join,
)
from tideline.operators.latest import Order, keep_latest
from tideline.operators.merge import (
    merge_latest,
    get_rows_to_insert,
    get_rows_to_upsert,
)
from tideline.operators.normalize import align_to_target
from tideline.operators.schema import new_fields, require_compatible_schema
from tideline.plans.compaction import compact_changes
from tideline.session import checkpoint_df
from tideline.sinks.layout import PartitionLayout, partition_by_key, partition_by_month
from tideline.sinks.warehouse import Warehouse
from tideline.spec import LoadMode, TableSpec

Deduplicator = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class BatchScope:
    """The partitions a batch's keys map to, and whether the keys are ``small`` enough to broadcast.

    ``layout`` and ``folders`` are ``None`` unless the table is partitioned by key columns.
    """

    layout: PartitionLayout | None
    folders: list[str] | None
    small: bool


def check_schema_compatibility(
    warehouse: Warehouse, table: str, schema: StructType, evolve: bool
) -> None:
    """Raise before any write if ``schema`` is incompatible with ``table``."""
    if warehouse.exists(table):
        validate = new_fields if evolve else require_compatible_schema
        validate(warehouse.read(table).schema, schema)


def merge_staged(
    warehouse: Warehouse,
    table: str,
    staged_df: DataFrame,
    spec: TableSpec,
    deduplicate: Deduplicator | None = None,
    rows_per_file: int = 0,
) -> None:
    """Merge staged rows using the spec's load mode. The merge is idempotent.

    Except in current mode, ``staged_df`` must be unique on the match keys, or ``deduplicate`` must
    make it so.
    """
    if spec.evolve and warehouse.exists(table):
        warehouse.widen(
            table, (deduplicate(staged_df) if deduplicate else staged_df).schema
        )
    if spec.mode is LoadMode.CURRENT:
        upsert_latest(warehouse, table, staged_df, spec.keys, [spec.version])
    else:
        has_version_column = spec.version.upper() in map(str.upper, staged_df.columns)
        layout = partition_by_month(spec.version) if has_version_column else None
        insert_new_rows(
            warehouse,
            table,
            staged_df,
            spec.match_keys,
            [spec.version],
            layout,
            deduplicate,
            rows_per_file,
        )


def insert_new_rows(
    warehouse: Warehouse,
    table: str,
    staged_df: DataFrame,
    keys: Sequence[str],
    null_safe_keys: Collection[str] = (),
    layout: PartitionLayout | None = None,
    deduplicate: Deduplicator | None = None,
    rows_per_file: int = 0,
) -> None:
    """Append staged rows whose ``keys`` are not in the table. ``layout`` applies only to a new table.

    ``deduplicate`` runs only on the new rows, so already loaded rows are never shuffled. If a run is
    interrupted while appending, the next one inserts only the keys that are still missing.
    """
    if not warehouse.exists(table):
        warehouse.replace(
            table,
            deduplicate(staged_df) if deduplicate else staged_df,
            layout,
            rows_per_file,
        )
        return
    warehouse.recover(table)
    if scope := compute_batch_scope(warehouse, table, staged_df, keys):
        target_df = warehouse.read(table, scope.folders)
        new_df = get_rows_to_insert(
            staged_df, target_df, keys, null_safe_keys, scope.small
        )
        warehouse.append(
            table,
            deduplicate(new_df) if deduplicate else new_df,
            rows_per_file=rows_per_file,
        )


def upsert_latest(
    warehouse: Warehouse,
    table: str,
    staged_df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    layout: PartitionLayout | None = None,
) -> DataFrame:
    """Atomically upsert, keeping the latest row per key by ``order_by``. Returns the rows written.

    On a tie, the staged row is used only in a load that adds columns, to backfill them. A table
    partitioned by key columns already has unique keys, so only the inserts and updates are written,
    as a change batch. Any other table is fully deduplicated and rewritten with ``layout``, which
    defaults to equal-sized key ranges. Every staged row must have a non-null key.
    """
    if not warehouse.exists(table):
        warehouse.replace(
            table,
            keep_latest(staged_df, keys, order_by),
            layout or partition_by_key(staged_df, keys),
        )
        return warehouse.read(table)
    warehouse.show_changes(table)
    if not (scope := compute_batch_scope(warehouse, table, staged_df, keys)):
        return staged_df
    target_df = warehouse.read_versions(table, scope.folders)
    staged_df = align_to_target(staged_df, target_df.schema)
    needs_backfill = warehouse.has_unfilled_columns(table)
    if scope.layout is None:
        merged_df = _merge_and_deduplicate(
            target_df, staged_df, keys, order_by, needs_backfill
        )
        warehouse.replace(
            table,
            merged_df,
            layout or partition_by_key(target_df.union(staged_df), keys),
        )
        return warehouse.read(table)

    upserts_df = get_rows_to_upsert(
        staged_df, target_df, keys, order_by, needs_backfill, scope.small
    )
    upserts_df = checkpoint_df(upserts_df.drop("_replaces"))
    if not upserts_df.isEmpty():
        compact_changes(
            warehouse, table, keys, warehouse.overlay(table, upserts_df, keys)
        )
    if needs_backfill:
        warehouse.mark_filled(table)
    return upserts_df


def compute_batch_scope(
    warehouse: Warehouse, table: str, batch_df: DataFrame, keys: Sequence[str]
) -> BatchScope | None:
    """Compute a batch's scope in ``table`` in one pass over its keys. Returns ``None`` if it is empty."""
    layout = warehouse.layout(table)
    if layout and not {*map(str.upper, layout.sources)} <= {*map(str.upper, keys)}:
        layout = None
    keys_df = batch_df.select(*columns(keys))
    partition_expr = expr(layout.expression) if layout else lit("")
    partition_bytes = dict(
        keys_df.groupBy(partition_expr)
        .agg(F.sum(estimate_row_bytes(keys_df.schema)))
        .collect()
    )
    if not partition_bytes:
        return None
    can_broadcast = sum(partition_bytes.values()) <= broadcast_limit(warehouse.spark)
    return BatchScope(
        layout, sorted(partition_bytes) if layout else None, can_broadcast
    )


def _merge_and_deduplicate(
    target_df: DataFrame,
    staged_df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    needs_backfill: bool,
) -> DataFrame:
    """Merge both inputs into one row per key, comparing only rows with duplicate or staged keys."""
    duplicate_flags_df = target_df.groupBy(*columns(keys)).agg(
        (count("*") > 1).alias("_repeated")
    )
    keys_df = (
        duplicate_flags_df.filter("_repeated")
        .drop("_repeated")
        .union(staged_df.select(*columns(keys)))
    )
    keys_df = checkpoint_df(keys_df)
    can_broadcast = fits_broadcast(keys_df)
    latest_df = merge_latest(
        semi_join(target_df, keys_df, small=can_broadcast),
        staged_df,
        keys,
        order_by,
        needs_backfill,
    )
    return anti_join(target_df, keys_df, small=can_broadcast).unionByName(latest_df)
