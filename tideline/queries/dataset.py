"""Exported tables, table specs and settings for the deployment.

An export directory contains the following Parquet tables:

- ``db_claims``, ``db_promo_claims``: application database tables.
- ``db_claims_next``: the source claims as of the next run.
- ``api_invoices``: a full export of one API entity, including soft-deleted records.
- ``wh_claims``, ``wh_promo_claims``, ``wh_invoices``: the target tables before the latest runs.
- ``pet_polls``, ``transaction_polls``: the rows returned by each poll in recent weeks.
- ``pilot_polls``: poll results for the tenants piloting a less reliable connector.
- ``api_pages``, ``installation_lists``: raw API responses containing records and tenant lists.
- ``table_manifest``, ``column_catalog``: the tables to load, and source and warehouse columns.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tideline.functions.times import timestamp_ntz_lit
from tideline.operators.filters import is_recent
from tideline.operators.normalize import lowercase_columns, uppercase_columns
from tideline.plans.api_sync import Landing
from tideline.sinks.layout import PartitionLayout
from tideline.sinks.warehouse import Warehouse
from tideline.sources.tenants import tenant_list
from tideline.spec import LoadMode, api_entity, database_table, get_lookback_cutoff

ENVIRONMENT = "PROD"
RUN_AT = datetime(2025, 3, 15)
NEXT_RUN_AT = datetime(2025, 3, 15, 12)

# Entity-specific fields, in addition to the common API fields. Weight is a string because some
# tenants include a unit.
ENTITY_FIELDS = {
    "Invoices": (
        "ClientId string, Status string, Total decimal(12,2), "
        "Payment struct<Kind string, Paid decimal(12,2), Payer struct<City string>>, "
        "Tags array<string>, Note string"
    ),
    "Transactions": (
        "InvoiceId string, PatientId string, Item struct<Code string, Category string>, "
        "Quantity double, Amount decimal(12,2), Note string"
    ),
    "Clients": (
        "Name string, Email string, Address struct<City string, Postcode string>, "
        "Balance decimal(12,2), Consent struct<Mail boolean>"
    ),
    "Patients": "ClientId string, Name string, Species string, Weight string, Alerts array<string>",
    "Codes": "Name string, Category string, Price decimal(12,2), Active boolean",
    "WellnessPlans": (
        "Name string, Price decimal(12,2), Benefits array<struct<Category string, Visits int>>"
    ),
    "PatientWellnessPlans": (
        "PatientId string, PlanId string, Active boolean, StartDate timestamp_ntz"
    ),
}

CLAIMS = database_table("Claims")
PETS = database_table("Pets")
PROMO_CLAIMS = database_table("Promo_Claims", LoadMode.INSERT_ONLY)
CLIENTS = api_entity("Clients", fields=ENTITY_FIELDS["Clients"])
INVOICES = api_entity("Invoices", fields=ENTITY_FIELDS["Invoices"])
TRANSACTIONS = api_entity(
    "Transactions", fields=ENTITY_FIELDS["Transactions"], evolve=True
)

CLAIMS_TABLE = CLAIMS.target_table(ENVIRONMENT)
PETS_TABLE = PETS.target_table(ENVIRONMENT)
PROMO_CLAIMS_TABLE = PROMO_CLAIMS.target_table(ENVIRONMENT)
INVOICES_TABLE = INVOICES.target_table(ENVIRONMENT)
TRANSACTIONS_TABLE = TRANSACTIONS.target_table(ENVIRONMENT)


def read_export(spark: SparkSession, export_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{export_dir}/{name}.parquet")


def read_landing(spark: SparkSession, export_dir: str) -> Landing:
    """Read the raw API responses from the backfill and the latest polls."""
    return Landing(
        read_export(spark, export_dir, "api_pages"),
        read_export(spark, export_dir, "installation_lists"),
    )


def read_catalogs(spark: SparkSession, export_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the source database and warehouse column catalogs."""
    catalog_df = read_export(spark, export_dir, "column_catalog")
    catalog_col = col("table_catalog")
    return catalog_df.filter(catalog_col == "source"), catalog_df.filter(
        catalog_col == "warehouse"
    )


def recent_claims(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the claims within the latest run's lookback window."""
    claims = read_export(spark, export_dir, "db_claims")
    return claims.filter(
        is_recent(CLAIMS, timestamp_ntz_lit(get_lookback_cutoff(RUN_AT)))
    )


def current_tenants(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return the tenants listed by the API in the latest run."""
    tenant_lists = read_export(spark, export_dir, "installation_lists")
    return tenant_list(tenant_lists.filter(col("run_at") == timestamp_ntz_lit(RUN_AT)))


def create_warehouse_with_table(
    table: str, df: DataFrame, layout: PartitionLayout | None = None
) -> Warehouse:
    """Create a scratch warehouse and write ``df`` to ``table`` with uppercase column names."""
    warehouse = Warehouse.scratch(df.sparkSession)
    warehouse.replace(table, uppercase_columns(df), layout)
    return warehouse


def read_warehouse_table(warehouse: Warehouse, table: str) -> DataFrame:
    """Read a warehouse table, lowercasing its column names to match the exports."""
    return lowercase_columns(warehouse.read(table))


def write_and_read_back(
    table: str, df: DataFrame, layout: PartitionLayout | None = None
) -> DataFrame:
    """Write ``df`` to ``table`` in a new scratch warehouse and read it back."""
    return read_warehouse_table(create_warehouse_with_table(table, df, layout), table)
