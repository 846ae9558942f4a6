"""Maintenance jobs that clean up the duplicates, drift and missed deletes left by regular loads.

Side tables are written first, keyed by the table snapshot that the job started from, and the main
table is swapped last. Rerunning an interrupted job therefore records no duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from tideline.audits.reconcile import plan_repairs, find_source_deletions
from tideline.functions.columns import all_not_null, as_struct, columns
from tideline.operators.joins import anti_join
from tideline.operators.latest import max_row_per_key, keep_latest
from tideline.sinks.layout import partition_by_key, partition_by_month
from tideline.sinks.warehouse import LOAD_ID, Warehouse
from tideline.spec import TableSpec


def prune_to_latest(warehouse: Warehouse, table: str, spec: TableSpec) -> None:
    """Keep the latest row per key, partitioned by key so that later loads write only changes."""
    df = warehouse.read(table)
    warehouse.replace(
        table,
        keep_latest(df, spec.keys, [spec.version]),
        partition_by_key(df, spec.keys),
    )


def compact_history(
    warehouse: Warehouse, table: str, spec: TableSpec, tiebreakers: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate a history table to one row per version, partitioned by month.

    Among duplicates, the greatest row by ``tiebreakers`` is kept. Rows with null keys move to
    ``<table>_QUARANTINE``, and duplicated versions are logged in ``<table>_COMPACTIONS``. Returns
    the compacted table, with each version's original row count in ``copies``.
    """
    snapshot_id = warehouse.backing_table(table)
    df = warehouse.read(table)
    valid_df = df.filter(all_not_null(spec.keys))
    version_counts_df = valid_df.groupBy(
        as_struct(spec.match_keys).alias("version")
    ).agg(count("*").alias("copies"))
    warehouse.record(
        f"{table}_QUARANTINE", df.filter(~all_not_null(spec.keys)), snapshot_id
    )
    warehouse.record(
        f"{table}_COMPACTIONS", version_counts_df.filter(col("copies") > 1), snapshot_id
    )
    warehouse.replace(
        table,
        max_row_per_key(valid_df, spec.match_keys, tiebreakers),
        partition_by_month(spec.version),
    )

    compactions_df = warehouse.read(f"{table}_COMPACTIONS", [snapshot_id]).toDF(
        "_version", "copies", LOAD_ID
    )
    return (
        warehouse.read(table)
        .join(compactions_df, as_struct(spec.match_keys) == col("_version"), "left")
        .select(*columns(df.columns), coalesce("copies", lit(1)).alias("copies"))
    )


def repair_current(
    warehouse: Warehouse, table: str, source_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Atomically sync a replica with a full extract of its source. Returns the applied repairs.

    Repairs are logged in ``<table>_REPAIRS``, and rows with null keys move to ``<table>_QUARANTINE``.
    """
    snapshot_id = warehouse.backing_table(table)
    target_df = warehouse.read(table)
    valid_df = target_df.filter(all_not_null(spec.keys))
    null_key_df = target_df.filter(~all_not_null(spec.keys))
    warehouse.record(f"{table}_QUARANTINE", null_key_df, snapshot_id)
    warehouse.record(
        f"{table}_REPAIRS", plan_repairs(source_df, valid_df, spec), snapshot_id
    )

    repairs_df = warehouse.read(f"{table}_REPAIRS", [snapshot_id]).drop(LOAD_ID)
    if not (repairs_df.isEmpty() and null_key_df.isEmpty()):
        unchanged_df = anti_join(valid_df, repairs_df.select(*columns(spec.keys)))
        upserts_df = repairs_df.filter(col("repair") != "delete").select(
            *columns(target_df.columns)
        )
        warehouse.replace(
            table,
            unchanged_df.unionByName(upserts_df),
            partition_by_key(target_df, spec.keys),
        )
    return repairs_df


def apply_source_removals(
    warehouse: Warehouse, table: str, export_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Propagate the deletes detected in a full export to the warehouse. Returns the tombstones.

    ``<table>_TOMBSTONES`` gets one row per deleted record, and ``<table>_LIVE`` gets the history
    without those records. The history table itself is not modified.
    """
    history_df = warehouse.read(table)
    warehouse.replace(
        f"{table}_TOMBSTONES", find_source_deletions(export_df, history_df, spec)
    )
    tombstones_df = warehouse.read(f"{table}_TOMBSTONES")
    warehouse.replace(
        f"{table}_LIVE",
        anti_join(history_df, tombstones_df.select(*columns(spec.keys))),
    )
    return tombstones_df
