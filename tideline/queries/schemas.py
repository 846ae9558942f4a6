"""Schema discovery, evolution and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit

from tideline.operators import catalog, fields
from tideline.operators.normalize import uppercase_columns
from tideline.plans.loads import merge_staged
from tideline.plans.screening import validate_lengths_and_stage
from tideline.queries.dataset import (
    CLAIMS,
    CLAIMS_TABLE,
    ENVIRONMENT,
    read_catalogs,
    read_export,
    read_warehouse_table,
    recent_claims,
    create_warehouse_with_table,
)
from tideline.sinks.warehouse import Warehouse
from tideline.sources.responses import records


def catalog_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List source column names, positions, types and lengths for the manifest's database tables."""
    source_catalog_df, _ = read_catalogs(spark, sf_dir)
    return catalog.manifest_columns(
        source_catalog_df, read_export(spark, sf_dir, "table_manifest")
    )


def map_column_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each source column to its warehouse type."""
    source_catalog_df, _ = read_catalogs(spark, sf_dir)
    return catalog.map_column_types(source_catalog_df)


def detect_new_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return source columns missing from the production staging and target tables."""
    return catalog.detect_new_columns(*read_catalogs(spark, sf_dir), ENVIRONMENT)


def resolve_new_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate the DDL that adds missing columns to the production target tables."""
    return catalog.resolve_new_columns(*read_catalogs(spark, sf_dir), ENVIRONMENT)


def catalog_type_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return production columns whose type or length is no longer compatible with the source."""
    return catalog.type_drift(*read_catalogs(spark, sf_dir), ENVIRONMENT)


def observed_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the flattened columns observed in each entity's landed records."""
    return fields.observed_columns(records(read_export(spark, sf_dir, "api_pages")))


def payload_type_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return API fields that arrive with more than one JSON type."""
    return fields.payload_type_drift(records(read_export(spark, sf_dir, "api_pages")))


def add_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the claims table after adding new source columns and appending a batch with them."""
    warehouse = create_warehouse_with_table(
        CLAIMS_TABLE, read_export(spark, sf_dir, "wh_claims")
    )
    batch_df = uppercase_columns(recent_claims(spark, sf_dir))
    warehouse.widen(CLAIMS_TABLE, batch_df.schema)
    warehouse.append(CLAIMS_TABLE, batch_df)
    return read_warehouse_table(warehouse, CLAIMS_TABLE)


def merge_with_new_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill new columns from a full extract and return the claims with each row's origin."""
    existing_df = read_export(spark, sf_dir, "wh_claims").withColumn(
        "origin", lit("old")
    )
    staged_df = read_export(spark, sf_dir, "db_claims").withColumn(
        "origin", lit("staged")
    )
    warehouse = create_warehouse_with_table(CLAIMS_TABLE, existing_df)
    merge_staged(warehouse, CLAIMS_TABLE, uppercase_columns(staged_df), CLAIMS)
    return (
        read_warehouse_table(warehouse, CLAIMS_TABLE)
        .filter(col("id").isNotNull())
        .select(
            "id",
            "updated_at",
            "status",
            "amount",
            "legacy_ref",
            "tier",
            "flagged",
            "line_codes",
            "origin",
        )
    )


def oversize_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report claim strings over the warehouse length limits; their rows are not staged."""
    _, warehouse_catalog_df = read_catalogs(spark, sf_dir)
    warehouse = Warehouse.scratch(spark)
    quarantine_table = f"{CLAIMS_TABLE}_OVERSIZE"
    validate_lengths_and_stage(
        warehouse,
        uppercase_columns(read_export(spark, sf_dir, "db_claims")),
        catalog.length_limits(warehouse_catalog_df, CLAIMS_TABLE),
        CLAIMS.staging_table(ENVIRONMENT),
        quarantine_table,
    )
    return read_warehouse_table(warehouse, quarantine_table).select(
        "id", inline("oversize")
    )
