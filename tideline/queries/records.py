"""Flatten, cast, validate and write extracted records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct
from pyspark.sql.types import StructType

from tideline.operators import fields, normalize
from tideline.operators.records import (
    discover_fields,
    exact_columns,
    flat_schema,
    typed_records,
)
from tideline.plans.screening import validate_and_route_records
from tideline.queries.dataset import CLIENTS, ENVIRONMENT, INVOICES, read_export
from tideline.sinks.layout import partition_by_day
from tideline.sinks.sized import write_sized
from tideline.sinks.warehouse import Warehouse
from tideline.sources.responses import records
from tideline.spec import COMMON_API_FIELDS


def normalize_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten and stage the nested invoice export, then align it to the target schema."""
    target_schema = normalize.uppercase_columns(
        read_export(spark, sf_dir, "wh_invoices")
    ).schema
    flattened_df = normalize.normalize(read_export(spark, sf_dir, "api_invoices"))
    staged_df = Warehouse.scratch(spark).stage(
        INVOICES.staging_table(ENVIRONMENT), flattened_df
    )
    return normalize.align_to_target(
        normalize.with_warehouse_names(staged_df), target_schema
    )


def unwrap_envelope(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per landed record, with its source metadata and the common API fields."""
    common_schema = StructType.fromDDL(COMMON_API_FIELDS)
    records_df = records(read_export(spark, sf_dir, "api_pages"))
    return records_df.select(
        "response_id", "array_index", "entity", "tenant", *exact_columns(common_schema)
    )


def flatten_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten the landed records into one row per field, without a declared schema."""
    records_df = records(read_export(spark, sf_dir, "api_pages"))
    return fields.field_rows(records_df, ["response_id", "array_index"])


def union_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Combine client records from all pages, merging schemas that differ by tenant and run."""
    pages_df = read_export(spark, sf_dir, "api_pages")
    clients_df = records(pages_df.filter(col("entity") == CLIENTS.name))
    discovered_fields = discover_fields(clients_df, {CLIENTS.name: CLIENTS.schema})[
        CLIENTS.name
    ].fields
    typed_df = typed_records(
        clients_df,
        discovered_fields,
        flat_schema(CLIENTS.schema, discovered_fields),
        "response_id",
        "array_index",
    )
    return normalize.lowercase_columns(typed_df).select(
        "response_id",
        "array_index",
        "installationid",
        "id",
        "name",
        "email",
        "address_city",
        "address_postcode",
        "balance",
        "consent_mail",
    )


def validate_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the landed records and return the quarantined ones with their rejection reasons."""
    warehouse = Warehouse.scratch(spark)
    quarantine_table = f"REJECTED_RECORDS_{ENVIRONMENT}"
    pages_df = read_export(spark, sf_dir, "api_pages")
    validate_and_route_records(
        warehouse, pages_df, f"ACCEPTED_RECORDS_{ENVIRONMENT}", quarantine_table
    )
    return warehouse.read(quarantine_table).select(
        "response_id", "array_index", "entity", "tenant", "reason"
    )


def timestamps_to_strings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the claims with timestamps formatted as strings."""
    return normalize.timestamps_to_strings(
        read_export(spark, sf_dir, "db_claims")
    ).select("id", "service_date", "note", "paid_at", "inserted_at", "updated_at")


def sized_write(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write polled transactions to daily partitions of size-limited files and summarize by day."""
    warehouse = Warehouse.scratch(spark)
    table = f"TRANSACTION_POLLS_{ENVIRONMENT}"
    polls_df = read_export(spark, sf_dir, "transaction_polls")
    write_sized(warehouse, table, polls_df, partition_by_day("poll_at", "poll_date"))
    return (
        warehouse.read_with_files(table)
        .groupBy(col("poll_date").cast("date").alias("poll_date"))
        .agg(
            count("*").alias("row_count"),
            F.sum("amount").alias("amount_sum"),
            count_distinct("file_path").alias("file_count"),
            F.max("file_size").alias("largest_file_bytes"),
        )
    )
