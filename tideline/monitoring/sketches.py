"""Approximate statistics over landed polls, using mergeable sketches built per task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from tideline.functions.columns import all_not_null, column, columns
from tideline.functions.times import seconds_between
from tideline.operators.merge import merge_latest
from tideline.sinks.warehouse import Warehouse
from tideline.spec import TableSpec

# 2^14 registers: about 8 KB per sketch and a standard error of 0.8%.
HLL_BITS = 14
LAG_PERCENTILES = (50, 95, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000


def daily_key_sketches(polls_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per day with HyperLogLog sketches of its distinct records and versions."""
    return (
        polls_df.filter(all_not_null(spec.keys))
        .groupBy(col("poll_at").cast("date").alias("poll_date"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64(*columns(spec.keys)), HLL_BITS).alias("records"),
            hll_sketch_agg(xxhash64(*columns(spec.match_keys)), HLL_BITS).alias(
                "versions"
            ),
        )
    )


def store_key_sketches(
    warehouse: Warehouse, table: str, polls_df: DataFrame, spec: TableSpec
) -> None:
    """Upsert daily sketches by ``poll_date``. ``polls_df`` must contain complete days."""
    sketches_df = daily_key_sketches(polls_df, spec)
    if warehouse.exists(table):
        sketches_df = merge_latest(
            warehouse.read(table), sketches_df, ["poll_date"], []
        )
    warehouse.replace(table, sketches_df)


def key_counts(sketches_df: DataFrame) -> DataFrame:
    """Estimate daily record counts and cumulative record and version counts from the sketches."""
    cumulative_window = Window.orderBy("poll_date")
    return sketches_df.select(
        "poll_date",
        "row_count",
        hll_sketch_estimate("records").alias("records_day"),
        hll_sketch_estimate(hll_union_agg("records").over(cumulative_window)).alias(
            "records_so_far"
        ),
        hll_sketch_estimate(hll_union_agg("versions").over(cumulative_window)).alias(
            "versions_so_far"
        ),
    )


def lag_quantiles(polls_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute per-tenant percentiles of the lag in seconds from a change to its first poll."""
    lag_seconds = floor(seconds_between(column(spec.version), F.min("poll_at"))).cast(
        "long"
    )
    probabilities = [percentile / 100 for percentile in LAG_PERCENTILES]
    tenant_lags_df = (
        polls_df.filter(all_not_null(spec.match_keys))
        .groupBy(*columns(spec.match_keys))
        .agg(lag_seconds.alias("lag"))
        .groupBy(column(spec.keys[0]))
        .agg(
            count("*").alias("version_count"),
            percentile_approx("lag", probabilities, QUANTILE_ACCURACY).alias("lags"),
        )
    )
    percentile_columns = {
        f"lag_p{percentile}": col("lags")[i]
        for i, percentile in enumerate(LAG_PERCENTILES)
    }
    return tenant_lags_df.withColumns(percentile_columns).drop("lags")


def heavy_hitter_tenants(
    df: DataFrame, tenant_column: str, min_share: float = 0.015
) -> DataFrame:
    """Return the tenants that account for at least ``min_share`` of the rows.

    The counts are exact: each task shuffles one partial count per tenant, which costs no more
    than a frequent-items sketch would.
    """
    counts_df = (
        df.filter(column(tenant_column).isNotNull())
        .groupBy(column(tenant_column))
        .agg(count("*").alias("estimated_rows"))
    )
    return counts_df.withColumn(
        "total_rows", counts_df.agg(F.sum("estimated_rows")).scalar()
    ).filter(col("estimated_rows") >= min_share * col("total_rows"))
