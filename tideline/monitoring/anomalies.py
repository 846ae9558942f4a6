"""Detect anomalous loads by scoring each one against its tenant's baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    asinh,
    avg,
    coalesce,
    col,
    concat_ws,
    expm1,
    greatest,
    least,
    lit,
    log,
    log1p,
    percentile,
    percentile_approx,
    signum,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tideline.functions.columns import all_not_null, as_struct, column
from tideline.functions.times import SECONDS_PER_HOUR, seconds_between
from tideline.monitoring.volume import expected_volumes, fit_volume_model
from tideline.session import checkpoint_df
from tideline.spec import TableSpec

# Interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349
# Weight of the cross-tenant prior, as an equivalent number of a tenant's own rows or loads.
PRIOR_ROWS, PRIOR_LOADS = 20, 4
# Tolerated drift of a mean, in row-level standard deviations, regardless of sample size.
SHIFT_TOLERANCE = 0.1
# Minimum standard deviation for log-scale values, even when the observed variance is zero.
MIN_STDDEV = 0.05
# Polls overlap, so it takes this many to deliver one poll's worth of new rows.
POLLS_PER_LOOKBACK = 4
HOURS_PER_POLL = 12


def score_loads(
    polls: DataFrame,
    spec: TableSpec,
    amount_col: str,
    null_check_cols: Sequence[str],
    threshold: float = 4.0,
) -> DataFrame:
    """Return a ``score`` and ``findings`` per tenant and poll, from the tenant's first poll on.

    Four metrics are scored: row count against the tenant's weekly seasonality, the fraction of rows
    with a null in ``null_check_cols``, source lag, and the magnitude of ``amount_col``. Deviations
    are measured in standard errors and scaled down for tenants with overdispersed loads.
    ``findings`` lists those that reach ``threshold``. A poll with no rows for a tenant counts as an
    empty load, so outages are detected too.

    Loads of any size are scored: small samples only widen the standard error, and small tenants'
    baselines are shrunk towards the global baseline. Lags and amounts are compared on a log scale.
    A poll's rows without a tenant form a single load with a null tenant.

    ``polls`` is scanned once. Window partitions hold one row per poll, regardless of tenant size.
    """
    metrics = checkpoint_df(
        _compute_load_metrics(polls, spec, amount_col, null_check_cols)
    )
    metric_names = ("null_share", "log_lag", "log_amount")
    overall = metrics.agg(
        struct(*[_pooled_moments(col(name)).alias(name) for name in metric_names])
    )
    loads = _with_expected_volumes(metrics).withColumn("overall", overall.scalar())
    deviations = {
        "volume": _volume_deviation(),
        "nulls": _proportion_deviation("null_share"),
        "lag": _mean_deviation("log_lag"),
        "amounts": _mean_deviation("log_amount"),
    }

    def label_anomaly(name: str) -> Column:
        direction = when(col(name) > 0, f"high_{name}").otherwise(f"low_{name}")
        return when(F.abs(name) >= threshold, direction)

    return (
        loads.withColumns(deviations)
        .withColumns({name: _robust_scale(col(name)) for name in deviations})
        .select(
            "tenant",
            "poll_at",
            col("rows").alias("row_count"),
            "expected_rows",
            col("null_share.mean").alias("null_share"),
            "mean_lag_hours",
            expm1("log_amount.mean").alias("typical_amount"),
            greatest(*map(F.abs, deviations)).alias("score"),
            concat_ws(",", *map(label_anomaly, deviations)).alias("findings"),
        )
    )


def _compute_load_metrics(
    polls: DataFrame, spec: TableSpec, amount_col: str, null_check_cols: Sequence[str]
) -> DataFrame:
    lag_seconds = seconds_between(column(spec.version), col("poll_at")).cast("double")
    lag_hours = lag_seconds / SECONDS_PER_HOUR
    return polls.groupBy(column(spec.keys[0]).alias("tenant"), "poll_at").agg(
        F.count("*").alias("rows"),
        _moments((~all_not_null(null_check_cols)).cast("double")).alias("null_share"),
        avg(lag_hours).alias("mean_lag_hours"),
        _moments(asinh(lag_hours / HOURS_PER_POLL)).alias("log_lag"),
        _moments(log1p(F.abs(column(amount_col)))).alias("log_amount"),
    )


def _with_expected_volumes(loads: DataFrame) -> DataFrame:
    """Add ``expected_rows`` and fill in an empty load for each poll that a tenant missed."""
    join_key = as_struct(["tenant", "poll_at"])
    nonempty_poll_at = when(col("rows") > 0, col("poll_at"))
    last_seen_at = F.max(nonempty_poll_at).over(
        Window.partitionBy("tenant").orderBy("poll_at")
    )
    return (
        expected_volumes(fit_volume_model(loads), loads)
        .withColumn("load", join_key)
        .join(
            loads.withColumn("load", join_key).drop("tenant", "poll_at"), "load", "left"
        )
        .fillna(0, ["rows"])
        .withColumn("last_heard", last_seen_at)
        .filter((col("rows") > 0) | all_not_null(["tenant", "last_heard"]))
    )


def _volume_deviation() -> Column:
    """Return the Poisson deviance residual of the row count.

    An empty load is scored on the whole run of consecutive empty loads it belongs to.
    """
    actual = col("rows")
    expected = col("expected_rows")
    gap_window = Window.partitionBy("tenant", "last_heard")
    missed_rows = (
        F.sum(when(actual == 0, expected)).over(gap_window) / POLLS_PER_LOOKBACK
    )
    deviance = when(actual == 0, greatest(expected, missed_rows)).otherwise(
        actual * log(actual / expected) - actual + expected
    )
    return signum(actual - expected) * sqrt(2 * F.abs(deviance))


def _moments(value: Column) -> Column:
    return struct(
        F.count(value).alias("count"),
        avg(value).alias("mean"),
        (var_pop(value) * F.count(value)).alias("scatter"),
    )


def _sums(moments: Column) -> list[Column]:
    """Return a load's count, sum, degrees of freedom and sum of squared deviations."""
    count = moments["count"]
    total = zeroifnull(moments["mean"] * count)
    sum_squares = zeroifnull(moments["scatter"])
    return [count, total, greatest(count - 1, lit(0)), sum_squares]


def _pooled_moments(moments: Column) -> Column:
    """Return the median of load means and the pooled within-load variance across all tenants."""
    dof, sum_squares = map(F.sum, _sums(moments)[2:])
    median = percentile_approx(moments["mean"], 0.5)
    variance = coalesce(try_divide(sum_squares, dof), var_pop(moments["mean"]))
    return struct(median.alias("mean"), variance.alias("variance"))


def _baseline_stats(metric: str) -> tuple[Column, Column, Column]:
    """Return the tenant's leave-one-out count, mean and variance, smoothed by the global prior."""
    window = Window.partitionBy("tenant")
    prior = col("overall")[metric]
    count, total, dof, sum_squares = (
        F.sum(stat).over(window) - stat for stat in _sums(col(metric))
    )
    mean = (total + PRIOR_ROWS * prior["mean"]) / (count + PRIOR_ROWS)
    variance = (sum_squares + PRIOR_ROWS * prior["variance"]) / (dof + PRIOR_ROWS)
    return count + PRIOR_ROWS, mean, variance


def _proportion_deviation(metric: str) -> Column:
    """Return the z-score of a proportion, using the arcsine transform to stabilize its variance."""
    current, (baseline_count, mean, _) = col(metric), _baseline_stats(metric)
    shift = asin(sqrt(current["mean"])) - asin(sqrt(least(F.abs(mean), lit(1.0))))
    return 2 * shift / sqrt(1 / current["count"] + 1 / baseline_count)


def _mean_deviation(metric: str) -> Column:
    current, (baseline_count, mean, variance) = col(metric), _baseline_stats(metric)
    var_factor = (
        try_divide(lit(1), current["count"]) + 1 / baseline_count + SHIFT_TOLERANCE**2
    )
    return (current["mean"] - mean) / sqrt((variance + MIN_STDDEV**2) * var_factor)


def _robust_scale(deviation: Column) -> Column:
    """Centre and scale by the median and IQR of the tenant's non-empty loads.

    The adjustment is weaker for tenants with few loads.
    """
    window = Window.partitionBy("tenant")
    nonempty_deviation = when(col("rows") > 0, deviation)
    other_load_count = greatest(F.count(nonempty_deviation).over(window) - 1, lit(0))
    weight = (other_load_count / (other_load_count + PRIOR_LOADS)) ** 2
    quartiles = percentile(nonempty_deviation, [0.25, 0.5, 0.75]).over(window)
    scale = greatest(lit(1.0), (quartiles[2] - quartiles[0]) / NORMAL_IQR) ** weight
    return coalesce(nonempty_deviation - weight * quartiles[1], deviation) / scale
