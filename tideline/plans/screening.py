"""Quarantine invalid input before a load, so that it cannot fail the write or reach the target."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size, to_json

from tideline.operators.validation import oversize_values, with_faults
from tideline.session import cached
from tideline.sinks.warehouse import Warehouse
from tideline.sources.responses import explode_elements


def validate_and_route_records(
    warehouse: Warehouse,
    responses_df: DataFrame,
    accepted_table: str,
    quarantine_table: str,
) -> None:
    """Route each element of the successful responses to either the accepted or quarantine table.

    A valid ``record`` stays parsed. An invalid one is stored as ``json`` text with its ``reason``.
    """
    lineage_cols = ["response_id", "array_index", "run_at", "entity", "tenant"]
    with cached(
        with_faults(explode_elements(responses_df).select(*lineage_cols, "record"))
    ) as checked_df:
        invalid_df = checked_df.filter(col("reason").isNotNull())
        warehouse.replace(
            quarantine_table,
            invalid_df.select(*lineage_cols, "reason", to_json("record").alias("json")),
        )
        warehouse.replace(
            accepted_table, checked_df.filter(col("reason").isNull()).drop("reason")
        )


def validate_lengths_and_stage(
    warehouse: Warehouse,
    df: DataFrame,
    max_lengths: Mapping[str, int],
    staging_table: str,
    quarantine_table: str,
) -> None:
    """Stage rows within ``max_lengths``; quarantine the rest untruncated, with an ``oversize`` list."""
    checked_df = df.withColumn("oversize", oversize_values(df, max_lengths))
    warehouse.replace(quarantine_table, checked_df.filter(size("oversize") > 0))
    warehouse.stage(
        staging_table, checked_df.filter(size("oversize") == 0).drop("oversize")
    )
