"""Model each tenant's row count per poll as a baseline level times weekly seasonality.

Seasonality is pooled across tenants because most have too little data to estimate their own.
Per-tenant estimates are shrunk towards the global pattern, less so as their row counts grow.
"""

from __future__ import annotations

from statistics import fmean, variance

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    floor,
    lit,
    map_from_entries,
    median,
    struct,
    transform,
    try_element_at,
    weekday,
)

from tideline.functions.columns import column

HOURS_PER_WEEK = 168
# The variance of a sample median is about this factor * MAD^2 / n (MAD: median absolute deviation).
MEDIAN_VARIANCE = 3.45
# Prior strength: at this many rows in an hour of the week, a tenant's own seasonality weighs 50%.
PRIOR_ROWS = 500


def poll_volumes(polls_df: DataFrame, tenant_column: str) -> DataFrame:
    """Count ``rows`` per ``tenant`` and ``poll_at``, which is the only input the model needs."""
    return polls_df.groupBy(column(tenant_column).alias("tenant"), "poll_at").agg(
        count("*").alias("rows")
    )


def fit_volume_model(volumes_df: DataFrame) -> DataFrame:
    """Return one row per tenant with an ``expected`` array of mean row counts by hour of the week.

    Each poll is normalized to the median total for its hour. This preserves each tenant's share
    while preventing reloads and outages from biasing the fit. Null tenants count as one tenant.
    """
    median_total = median("total").over(Window.partitionBy("hour"))
    poll_weights_df = (
        volumes_df.groupBy("poll_at")
        .agg(F.sum("rows").alias("total"))
        .withColumn("hour", _hour_of_week())
        .withColumn("usual", median_total)
        .withColumn("weight", col("usual") / col("total"))
    )
    mad = median(F.abs(col("total") - col("usual")))
    hourly_stats = (
        poll_weights_df.groupBy("hour")
        .agg(
            count("*").alias("polls"),
            F.max("usual").alias("mean"),
            (MEDIAN_VARIANCE * mad * mad).alias("spread"),
        )
        .collect()
    )
    seasonality = _global_weekly_seasonality(hourly_stats)
    polls_per_hour = {row.hour: row.polls for row in hourly_stats}
    exposure = [
        factor * polls_per_hour.get(hour, 0) for hour, factor in enumerate(seasonality)
    ]

    level = col("rows") / (sum(exposure) or 1)

    def estimate_rows(factor: Column, hour: Column) -> Column:
        observed = coalesce(try_element_at("by_hour", hour), lit(0))
        return (
            level
            * factor
            * (observed + PRIOR_ROWS)
            / (level * lit(exposure)[hour] + PRIOR_ROWS)
        )

    return (
        volumes_df.join(poll_weights_df, "poll_at")
        .groupBy("tenant", "hour")
        .agg(F.sum(col("rows") * col("weight")).alias("rows"))
        .groupBy("tenant")
        .agg(
            F.sum("rows").alias("rows"),
            map_from_entries(collect_list(struct("hour", "rows"))).alias("by_hour"),
        )
        .select("tenant", transform(lit(seasonality), estimate_rows).alias("expected"))
    )


def expected_volumes(model_df: DataFrame, polls_df: DataFrame) -> DataFrame:
    """Return ``expected_rows`` per tenant in the model and distinct ``poll_at`` in ``polls_df``."""
    poll_times = polls_df.agg(collect_set("poll_at")).scalar()
    return (
        model_df.withColumn("times", poll_times)
        .withColumn("poll_at", explode("times"))
        .select(
            "tenant", "poll_at", col("expected")[_hour_of_week()].alias("expected_rows")
        )
    )


def forecast_volumes(model_df: DataFrame, volumes_df: DataFrame) -> DataFrame:
    """Return ``predicted_rows`` and ``actual_rows`` per tenant for each poll in ``volumes_df``.

    The forecast is the Poisson median for the expected mean, which minimizes absolute error.
    """
    return (
        expected_volumes(model_df.filter(col("tenant").isNotNull()), volumes_df)
        .join(volumes_df, ["tenant", "poll_at"], "left")
        .select(
            "tenant",
            "poll_at",
            coalesce("rows", lit(0)).alias("actual_rows"),
            floor(col("expected_rows") + 1 / 3).cast("double").alias("predicted_rows"),
        )
    )


def _hour_of_week() -> Column:
    return weekday(col("poll_at").cast("date")) * 24 + F.hour("poll_at")


def _global_weekly_seasonality(hourly_stats: list[Row]) -> list[float]:
    """Compute hour-of-week factors, shrunk towards 1 by the share of variance due to noise."""
    seasonality = [1.0] * HOURS_PER_WEEK
    between_variance = (
        variance(row.mean for row in hourly_stats) if len(hourly_stats) > 1 else 0
    )
    if between_variance:
        noise_variance = fmean(
            [row.spread / row.polls for row in hourly_stats if row.polls > 1] or [0]
        )
        signal_weight = max(0.0, 1 - noise_variance / between_variance)
        global_mean = fmean(
            [row.mean for row in hourly_stats], [row.polls for row in hourly_stats]
        )
        for row in hourly_stats:
            seasonality[row.hour] = 1 + signal_weight * (row.mean / global_mean - 1)
    return seasonality
