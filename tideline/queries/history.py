"""Read and maintain the version history of invoices."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tideline.functions.columns import all_not_null
from tideline.operators.history import History
from tideline.operators.latest import min_row_per_key
from tideline.operators.normalize import lowercase_columns
from tideline.plans import maintenance
from tideline.queries.dataset import (
    INVOICES,
    INVOICES_TABLE,
    read_export,
    write_and_read_back,
    create_warehouse_with_table,
)
from tideline.sinks.layout import partition_by_value

RECORD_KEY = ("installationid", "id")
VERSION = (*RECORD_KEY, "apilastchangedate")
# When deduplicating a version, keep the row that sorts highest on these columns.
TIEBREAK_COLUMNS = ("total", "status")
SNAPSHOT_TIMES = (datetime(2025, 1, 1), datetime(2025, 2, 1), datetime(2025, 3, 1))


def history_current(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest version of each invoice."""
    latest_versions = _read_invoice_history(spark, sf_dir).current()
    return latest_versions.select(
        *VERSION, "status", "total", "version_count", "first_changed_at"
    )


def history_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return the validity interval (SCD Type 2) of each invoice version."""
    intervals = write_and_read_back(
        f"{INVOICES_TABLE}_INTERVALS", _read_invoice_history(spark, sf_dir).intervals()
    )
    return intervals.select(
        *RECORD_KEY,
        "version_no",
        "valid_from",
        "valid_to",
        "is_current",
        "status",
        "total",
    )


def history_snapshots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return three start-of-month invoice snapshots, partitioned by snapshot time."""
    snapshots = _read_invoice_history(spark, sf_dir).snapshots(SNAPSHOT_TIMES)
    layout = partition_by_value("SNAPSHOT_AT", "SNAPSHOT")
    return write_and_read_back(f"{INVOICES_TABLE}_SNAPSHOTS", snapshots, layout).select(
        "snapshot_at", *VERSION, "status", "total"
    )


def history_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return old and new values for each change to an invoice's total, status, payment or note."""
    return _read_invoice_history(
        spark, sf_dir, (*TIEBREAK_COLUMNS, "payment_paid", "note")
    ).changes()


def history_as_of_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each transaction version to the invoice version valid as of its change timestamp."""
    polls = read_export(spark, sf_dir, "transaction_polls").filter(
        all_not_null(VERSION)
    )
    transactions = min_row_per_key(
        polls.select(*VERSION, "invoiceid", "amount", "seq"), VERSION, ["seq"]
    )
    return _read_invoice_history(spark, sf_dir).as_of(
        transactions.drop("seq"),
        on=["installationid", "invoiceid"],
        at="apilastchangedate",
        names={
            "apilastchangedate": "invoice_changed_at",
            "status": "invoice_status",
            "total": "invoice_total",
        },
        sample_from=polls,
    )


def history_compact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the invoice history and return each version with its original row count."""
    warehouse = create_warehouse_with_table(
        INVOICES_TABLE, read_export(spark, sf_dir, "wh_invoices")
    )
    compacted = maintenance.compact_history(
        warehouse, INVOICES_TABLE, INVOICES, TIEBREAK_COLUMNS
    )
    return lowercase_columns(compacted).select(*VERSION, "status", "total", "copies")


def apply_source_removals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return tombstones for warehouse invoices that were deleted at the source."""
    warehouse = create_warehouse_with_table(
        INVOICES_TABLE, read_export(spark, sf_dir, "wh_invoices")
    )
    source_invoices = read_export(spark, sf_dir, "api_invoices")
    return lowercase_columns(
        maintenance.apply_source_removals(
            warehouse, INVOICES_TABLE, source_invoices, INVOICES
        )
    )


def _read_invoice_history(
    spark: SparkSession, sf_dir: str, values: Sequence[str] = TIEBREAK_COLUMNS
) -> History:
    return History(
        read_export(spark, sf_dir, "wh_invoices"),
        RECORD_KEY,
        "apilastchangedate",
        values,
    )
