"""Standalone merge and deduplication steps with the exact semantics of their SQL statements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tideline.functions.times import timestamp_ntz_lit
from tideline.operators import latest
from tideline.operators.filters import is_live
from tideline.operators.normalize import normalize, with_warehouse_names
from tideline.plans.loads import insert_new_rows
from tideline.plans.maintenance import prune_to_latest
from tideline.queries.dataset import (
    CLAIMS,
    CLAIMS_TABLE,
    INVOICES,
    INVOICES_TABLE,
    PROMO_CLAIMS,
    PROMO_CLAIMS_TABLE,
    RUN_AT,
    TRANSACTIONS,
    TRANSACTIONS_TABLE,
    read_export,
    read_warehouse_table,
    create_warehouse_with_table,
)
from tideline.sinks.layout import PartitionLayout, partition_by_month


def merge_by_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert all staged promotion claims with a new id and return the target table."""
    target = read_export(spark, sf_dir, "wh_promo_claims")
    staged = read_export(spark, sf_dir, "db_promo_claims")
    return _run_merge(PROMO_CLAIMS_TABLE, target, staged, PROMO_CLAIMS.keys)


def merge_by_tenant_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert all live exported invoices with a new (tenant, id) and return the target table."""
    target = read_export(spark, sf_dir, "wh_invoices")
    staged = read_export(spark, sf_dir, "api_invoices").filter(is_live(INVOICES))
    return _run_merge(INVOICES_TABLE, target, staged, INVOICES.keys).select(
        "installationid", "id", "apilastchangedate", "status", "total", "inserted"
    )


def merge_by_version(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert all source claims with a new (id, updated_at) and return the target table."""
    target = read_export(spark, sf_dir, "wh_claims")
    staged = read_export(spark, sf_dir, "db_claims")
    return _run_merge(CLAIMS_TABLE, target, staged, CLAIMS.match_keys).select(
        "id", "updated_at", "status", "amount", "inserted"
    )


def merge_by_tenant_version(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the latest poll into the history of earlier polls and return the inserted rows."""
    polls = read_export(spark, sf_dir, "transaction_polls")
    is_latest_poll = col("poll_at") >= timestamp_ntz_lit(RUN_AT)
    history = _run_merge(
        TRANSACTIONS_TABLE,
        polls.filter(~is_latest_poll),
        polls.filter(is_latest_poll),
        TRANSACTIONS.match_keys,
        partition_by_month(TRANSACTIONS.version),
    )
    return history.filter("inserted").select(
        "seq", "installationid", "id", "apilastchangedate", "invoiceid", "amount"
    )


def delete_superseded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delete superseded claims by matching on values and return the remaining rows.

    An id is dropped entirely if several of its rows tie for the latest version.
    """
    warehouse = create_warehouse_with_table(
        CLAIMS_TABLE, read_export(spark, sf_dir, "wh_claims")
    )
    remaining_claims = latest.delete_superseded(
        warehouse.read(CLAIMS_TABLE), CLAIMS.keys, CLAIMS.version
    )
    warehouse.replace(CLAIMS_TABLE, remaining_claims)
    return read_warehouse_table(warehouse, CLAIMS_TABLE).select(
        "id", "updated_at", "status", "amount"
    )


def keep_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate claims to the latest row per id, preserving every id."""
    warehouse = create_warehouse_with_table(
        CLAIMS_TABLE, read_export(spark, sf_dir, "wh_claims")
    )
    prune_to_latest(warehouse, CLAIMS_TABLE, CLAIMS)
    return read_warehouse_table(warehouse, CLAIMS_TABLE)


def rank_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank each pet's polled rows by version, latest first."""
    polls = read_export(spark, sf_dir, "pet_polls").select(
        "seq", "id", "updated_at", "poll_at"
    )
    return latest.rank_versions(polls, ["id"], "updated_at", arrival="seq")


def _run_merge(
    table: str,
    target: DataFrame,
    staged: DataFrame,
    merge_keys: Sequence[str],
    layout: PartitionLayout | None = None,
) -> DataFrame:
    """Write ``target``, run an insert-only merge of ``staged`` and return the resulting table.

    The ``inserted`` column flags the new rows.
    """

    def flag_and_normalize(df: DataFrame, inserted: bool) -> DataFrame:
        return with_warehouse_names(normalize(df.withColumn("inserted", lit(inserted))))

    warehouse = create_warehouse_with_table(
        table, flag_and_normalize(target, False), layout
    )
    staged = flag_and_normalize(staged, True)
    warehouse.widen(table, staged.schema)
    insert_new_rows(warehouse, table, staged, merge_keys)
    return read_warehouse_table(warehouse, table)
