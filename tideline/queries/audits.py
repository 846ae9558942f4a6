"""Find and repair the differences between the warehouse and its sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tideline.audits import integrity, profile, reconcile
from tideline.operators.normalize import lowercase_columns, union_batches
from tideline.plans import maintenance
from tideline.queries.dataset import (
    CLAIMS,
    CLAIMS_TABLE,
    INVOICES,
    PROMO_CLAIMS,
    RUN_AT,
    TRANSACTIONS,
    read_export,
    create_warehouse_with_table,
)


def reconcile_current(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the claims that are missing, extra or different in the replica relative to the source."""
    findings_df = reconcile.reconcile_current(
        *_read_source_and_target_claims(spark, sf_dir), CLAIMS
    )
    return findings_df.toDF(
        "id", "finding", "source_updated_at", "target_updated_at", "changed_columns"
    )


def repair_current(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sync the stored claims with the source and return the applied repairs."""
    source_df, target_df = _read_source_and_target_claims(spark, sf_dir)
    warehouse = create_warehouse_with_table(CLAIMS_TABLE, target_df)
    repairs_df = maintenance.repair_current(warehouse, CLAIMS_TABLE, source_df, CLAIMS)
    return lowercase_columns(repairs_df).select(
        "id", "repair", "rows_replaced", "status", "amount", "updated_at"
    )


def reconcile_key_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare source and replica checksums for each range of 100 claim IDs."""
    compare_cols = ["updated_at", "status", "amount"]
    return reconcile.reconcile_key_ranges(
        *_read_source_and_target_claims(spark, sf_dir), "id", compare_cols, width=100
    )


def reconcile_tenants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how completely the invoice history covers each tenant's live invoices."""
    export_df = read_export(spark, sf_dir, "api_invoices")
    history_df = read_export(spark, sf_dir, "wh_invoices")
    return lowercase_columns(
        reconcile.reconcile_tenants(export_df, history_df, INVOICES)
    )


def lookback_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the claims extracted and the changes missed by lookback windows of 1 to 30 days."""
    return reconcile.compute_lookback_coverage(
        *_read_source_and_target_claims(spark, sf_dir), CLAIMS, RUN_AT, max_days=30
    )


def column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile every claims column in both the source and the replica."""
    return union_batches(
        profile.profile_columns(df).select(lit(side).alias("side"), "*")
        for side, df in zip(
            ("source", "target"),
            _read_source_and_target_claims(spark, sf_dir),
            strict=True,
        )
    )


def duplicate_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find duplicate keys and keys containing nulls in one target table per load mode."""
    target_specs = {
        "wh_invoices": INVOICES,
        "wh_claims": CLAIMS,
        "wh_promo_claims": PROMO_CLAIMS,
    }
    return union_batches(
        lowercase_columns(
            integrity.find_duplicate_keys(
                read_export(spark, sf_dir, table), spec.unique_keys
            )
        )
        .withColumn("id", col("id").cast("string"))
        .select(lit(table).alias("target_table"), "*")
        for table, spec in target_specs.items()
    )


def ambiguous_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find polled transaction keys that differ only in case or surrounding whitespace."""
    polls_df = read_export(spark, sf_dir, "transaction_polls")
    return lowercase_columns(integrity.find_ambiguous_keys(polls_df, TRANSACTIONS.keys))


def silent_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find transaction versions whose values changed between polls without a new change timestamp."""
    polls_df = read_export(spark, sf_dir, "transaction_polls")
    value_cols = ["invoiceid", "patientid", "item", "quantity", "amount", "note"]
    return lowercase_columns(
        integrity.find_unversioned_changes(polls_df, TRANSACTIONS, value_cols)
    ).select(
        "installationid",
        "id",
        "apilastchangedate",
        "sightings",
        "variants",
        col("kept.amount").alias("kept_amount"),
        col("latest.amount").alias("latest_amount"),
        "noticed_at",
    )


def paging_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find records returned more than once within a paginated scan."""
    return integrity.find_pagination_duplicates(read_export(spark, sf_dir, "api_pages"))


def orphan_references(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find claims and invoices that are referenced by foreign keys but missing from the warehouse."""
    missing_invoices_df = integrity.find_missing_parents(
        read_export(spark, sf_dir, "transaction_polls"),
        {"installationid": "installationid", "id": "invoiceid"},
        read_export(spark, sf_dir, "wh_invoices"),
        read_export(spark, sf_dir, "api_invoices"),
        INVOICES,
    )
    source_df, target_df = _read_source_and_target_claims(spark, sf_dir)
    promo_claims_df = read_export(spark, sf_dir, "wh_promo_claims")
    missing_claims_df = integrity.find_missing_parents(
        promo_claims_df, {"id": "claim_id"}, target_df, source_df, CLAIMS
    )
    parent_id = col("id").cast("string")
    missing_parents_df = union_batches(
        df.withColumns({"link_name": lit(name), "parent_id": parent_id}).drop("id")
        for name, df in {
            "transaction_invoice": missing_invoices_df,
            "promo_claim": missing_claims_df,
        }.items()
    )
    return missing_parents_df.select(
        "link_name", "installationid", "parent_id", "child_rows", "finding"
    )


def _read_source_and_target_claims(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the claims exported from the source database and from the warehouse."""
    return read_export(spark, sf_dir, "db_claims"), read_export(
        spark, sf_dir, "wh_claims"
    )
