"""Row filters for full and incremental extracts."""

from __future__ import annotations

from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, when

from tideline.functions.columns import column
from tideline.operators.joins import semi_join
from tideline.spec import TableSpec


class ExtractMode(StrEnum):
    """Whether an extract is full (all live records) or incremental (only recent ones)."""

    ALL = "all"
    LATEST = "latest"


def is_recent(spec: TableSpec, cutoff: Column) -> Column:
    """Match rows created or updated at or after ``cutoff``.

    There is no upper bound, since source clocks may run ahead. Either timestamp alone can match.
    """
    return (column(spec.created) >= cutoff) | (column(spec.version) >= cutoff)


def is_live(spec: TableSpec) -> Column:
    """Match rows that are not soft-deleted. Even a future removal date counts as deleted."""
    return column(spec.removed).isNull() if spec.removed else lit(True)


def extract_filter(spec: TableSpec, cutoff: Column | None) -> Column:
    """Match live rows, restricted to recent ones if ``cutoff`` is given."""
    return is_live(spec) if cutoff is None else is_live(spec) & is_recent(spec, cutoff)


def rows_by_extract_mode(df: DataFrame, spec: TableSpec, cutoff: Column) -> DataFrame:
    """Emit each row once per ``extract_mode`` that includes it, in a single scan."""
    modes = when(
        is_recent(spec, cutoff), lit([mode.value for mode in ExtractMode])
    ).otherwise(lit([ExtractMode.ALL.value]))
    return df.filter(is_live(spec)).select(explode(modes).alias("extract_mode"), "*")


def filter_by_tenants(
    df: DataFrame, tenant_column: str, tenants_df: DataFrame
) -> DataFrame:
    """Return the rows whose tenant appears in the ``tenant`` column of ``tenants_df``."""
    return semi_join(df, tenants_df.select(col("tenant").alias(tenant_column)))
