"""End-to-end replication jobs, from source to target table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tideline.functions.columns import shared_columns
from tideline.functions.times import timestamp_ntz_lit
from tideline.monitoring.polls import poll_effects
from tideline.operators.filters import ExtractMode
from tideline.operators.latest import earliest_arrival_order
from tideline.operators.normalize import union_batches, uppercase_columns
from tideline.plans import api_sync, database_sync
from tideline.plans.loads import upsert_latest
from tideline.plans.recorded_landing import land_recording
from tideline.plans.response_load import LINEAGE
from tideline.queries.dataset import (
    CLAIMS,
    CLAIMS_TABLE,
    ENTITY_FIELDS,
    ENVIRONMENT,
    INVOICES,
    INVOICES_TABLE,
    NEXT_RUN_AT,
    PETS,
    PETS_TABLE,
    PROMO_CLAIMS,
    PROMO_CLAIMS_TABLE,
    RUN_AT,
    read_export,
    read_landing,
    read_warehouse_table,
    create_warehouse_with_table,
)
from tideline.session import create_small_df
from tideline.sinks.layout import partition_by_month
from tideline.sinks.warehouse import Warehouse
from tideline.sources.tables import Exports
from tideline.spec import LoadMode, entity_specs

ENTITY_VERSIONS_SCHEMA = (
    "entity string, installationid string, id string, apilastchangedate timestamp_ntz, "
    "apicreatedate timestamp_ntz, name string, loaded_at timestamp_ntz"
)


def sync_current(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the last two days of claims with schema evolution and return the replica."""
    warehouse = create_warehouse_with_table(
        CLAIMS_TABLE, read_export(spark, sf_dir, "wh_claims")
    )
    source = Exports({CLAIMS.name: read_export(spark, sf_dir, "db_claims")}.get)
    database_sync.sync_table(source, warehouse, CLAIMS, ENVIRONMENT, RUN_AT)
    return read_warehouse_table(warehouse, CLAIMS_TABLE)


def sync_current_twice(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the claims replica after two syncs 12 hours apart; the second writes only changes."""
    warehouse = create_warehouse_with_table(
        CLAIMS_TABLE, read_export(spark, sf_dir, "wh_claims")
    )
    for run_at, export_name in [(RUN_AT, "db_claims"), (NEXT_RUN_AT, "db_claims_next")]:
        source = Exports({CLAIMS.name: read_export(spark, sf_dir, export_name)}.get)
        database_sync.sync_current(source, warehouse, CLAIMS, ENVIRONMENT, run_at)
    return read_warehouse_table(warehouse, CLAIMS_TABLE).withColumnRenamed(
        "_loaded_at", "loaded_at"
    )


def sync_insert_only(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Insert promotion claims with new ids from a full extract and return the target table."""
    warehouse = create_warehouse_with_table(
        PROMO_CLAIMS_TABLE, read_export(spark, sf_dir, "wh_promo_claims")
    )
    source = Exports(
        {PROMO_CLAIMS.name: read_export(spark, sf_dir, "db_promo_claims")}.get
    )
    database_sync.sync_table(source, warehouse, PROMO_CLAIMS, ENVIRONMENT)
    return read_warehouse_table(warehouse, PROMO_CLAIMS_TABLE)


def sync_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sync all database tables and return the run report. Tables with no export read as empty."""
    pet_polls = read_export(spark, sf_dir, "pet_polls")
    source_tables = {
        CLAIMS.name: read_export(spark, sf_dir, "db_claims"),
        PROMO_CLAIMS.name: read_export(spark, sf_dir, "db_promo_claims"),
        PETS.name: pet_polls.filter(col("poll_at") == timestamp_ntz_lit(RUN_AT)),
    }
    empty_df = create_small_df(
        spark, [], "id bigint, inserted_at timestamp_ntz, updated_at timestamp_ntz"
    )
    target_tables = {
        CLAIMS_TABLE: read_export(spark, sf_dir, "wh_claims"),
        PROMO_CLAIMS_TABLE: read_export(spark, sf_dir, "wh_promo_claims"),
        PETS_TABLE: pet_polls.filter(col("poll_at") < timestamp_ntz_lit(RUN_AT)),
    }
    warehouse = Warehouse.scratch(spark)
    for table, df in target_tables.items():
        warehouse.replace(table, uppercase_columns(df))

    source = Exports(lambda table: source_tables.get(table, empty_df))
    manifest = read_export(spark, sf_dir, "table_manifest")
    return database_sync.sync_tables(
        source, warehouse, manifest, ENVIRONMENT, RUN_AT
    ).drop("error")


def land_api_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the planned requests of the recorded runs and return all landed responses."""
    manifest = read_export(spark, sf_dir, "table_manifest")
    warehouse = Warehouse.scratch(spark)
    landed_responses = land_recording(
        read_landing(spark, sf_dir), warehouse, manifest, ENVIRONMENT
    )
    return landed_responses.select(
        "response_id",
        "scan_id",
        "run_at",
        "extract_mode",
        "entity",
        "tenant",
        "page_skip",
        "page_top",
        "try_no",
        "http_status",
        "body",
    )


def sync_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the latest poll from its raw pages and return the updated invoice history."""
    warehouse = _create_invoice_warehouse(spark, sf_dir)
    api_sync.sync_history(
        read_landing(spark, sf_dir), warehouse, INVOICES, ENVIRONMENT, RUN_AT
    )
    return read_warehouse_table(warehouse, INVOICES_TABLE)


def sync_history_entities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load every poll in order and return the versions from all entity history tables."""
    landing = read_landing(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    manifest = read_export(spark, sf_dir, "table_manifest")
    specs = entity_specs(manifest, LoadMode.HISTORY)
    for run_at, mode in landing.runs([spec.name for spec in specs]):
        if mode is ExtractMode.LATEST:
            api_sync.sync_entities(
                landing, warehouse, manifest, ENVIRONMENT, run_at, fields=ENTITY_FIELDS
            )

    versions = create_small_df(spark, [], ENTITY_VERSIONS_SCHEMA)
    for spec in specs:
        if warehouse.exists(table := spec.target_table(ENVIRONMENT)):
            lineage_cols = {"entity": lit(spec.name), "loaded_at": col("_loaded_at")}
            history = read_warehouse_table(warehouse, table).withColumns(lineage_cols)
            versions = union_batches(
                [versions, history.select(shared_columns(history, versions))]
            )
    return versions


def backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill invoices that have no stored version from the full extract; return the history."""
    warehouse = _create_invoice_warehouse(spark, sf_dir)
    api_sync.backfill(read_landing(spark, sf_dir), warehouse, INVOICES, ENVIRONMENT)
    return read_warehouse_table(warehouse, INVOICES_TABLE)


def backfill_then_sync(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the backfill and subsequent polls and return the inserted invoices with run lineage."""
    warehouse = _create_invoice_warehouse(spark, sf_dir)
    warehouse.widen(INVOICES_TABLE, StructType.fromDDL(LINEAGE))
    api_sync.catch_up(read_landing(spark, sf_dir), warehouse, INVOICES, ENVIRONMENT)
    return (
        read_warehouse_table(warehouse, INVOICES_TABLE)
        .filter(col("_loaded_at").isNotNull())
        .select(
            "installationid",
            "id",
            "apilastchangedate",
            col("_loaded_at").alias("run_at"),
            col("_loaded_by").alias("extract_mode"),
            "status",
            "total",
        )
    )


def replay_current_polls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the pets replica from all landed polls and return upsert metrics for each poll."""
    polls = read_export(spark, sf_dir, "pet_polls")
    warehouse = Warehouse.scratch(spark)
    order_by = [PETS.version, earliest_arrival_order("seq")]
    upsert_latest(warehouse, PETS_TABLE, uppercase_columns(polls), PETS.keys, order_by)
    warehouse.replace(f"{PETS_TABLE}_REPLAY", poll_effects(polls, PETS))
    return warehouse.read(f"{PETS_TABLE}_REPLAY")


def _create_invoice_warehouse(spark: SparkSession, sf_dir: str) -> Warehouse:
    invoices = read_export(spark, sf_dir, "wh_invoices")
    return create_warehouse_with_table(
        INVOICES_TABLE, invoices, partition_by_month(INVOICES.version)
    )
