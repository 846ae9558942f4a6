"""Reports and a latency model for landed API responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    min_by,
    octet_length,
    sqrt,
    when,
    window,
)

from tideline.operators.joins import semi_join
from tideline.sources.responses import PAGE_KEYS, record_count
from tideline.sources.tenants import tenant_list
from tideline.spec import BATCH_BYTES


def load_report(
    responses: DataFrame, tenant_lists: DataFrame, entities: Sequence[str]
) -> DataFrame:
    """Report page counts, record counts and outcome per run in ``responses``, entity and tenant.

    The report is driven by ``tenant_lists``, so tenants with no responses are included.
    """
    load_keys = ["run_at", "entity", "tenant"]
    tenants = semi_join(
        tenant_list(tenant_lists), responses.select("run_at").distinct()
    )
    entity = explode(lit(list(entities)).cast("array<string>")).alias("entity")
    expected_loads = tenants.select("run_at", entity, "tenant")
    records = col("records")
    pages = (
        responses.withColumn("records", record_count())
        .groupBy(*load_keys, *PAGE_KEYS)
        .agg(
            F.count("*").alias("responses"),
            min_by(records, when(records.isNotNull(), col("response_id"))).alias(
                "records"
            ),
        )
    )
    loads = pages.groupBy(*load_keys).agg(
        F.sum("responses").alias("responses"),
        F.count(records).alias("good_pages"),
        count_if(records.isNull()).alias("failed_pages"),
        F.sum(records).alias("record_count"),
    )
    outcome = (
        when(col("responses") == 0, "not_scanned")
        .when(col("good_pages") == 0, "failed")
        .when(col("failed_pages") > 0, "incomplete")
        .when(col("record_count") == 0, "no_data")
        .otherwise("loaded")
    )
    return (
        expected_loads.join(loads, load_keys, "left")
        .fillna(0)
        .withColumn("outcome", outcome)
    )


def batch_sizes(responses: DataFrame, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Report payload bytes and estimated records per batch for each entity and tenant."""
    valid_bytes = when(col("records").isNotNull(), col("bytes"))
    sizes = (
        responses.select(
            "entity",
            "tenant",
            record_count().alias("records"),
            _body_bytes().alias("bytes"),
        )
        .groupBy("entity", "tenant")
        .agg(
            F.count("records").alias("responses"),
            F.sum("records").alias("record_count"),
            F.sum(valid_bytes).alias("total_bytes"),
            F.max(valid_bytes).alias("largest_bytes"),
        )
    )
    batch_rows = expr(
        f"cast(record_count AS decimal(20,0)) * {batch_bytes:d} div total_bytes"
    )
    return sizes.filter(col("responses") > 0).withColumn(
        "rows_per_batch", when(col("record_count") > 0, greatest(batch_rows, lit(1)))
    )


def fetch_health(
    responses: DataFrame, window_duration: str = "10 minutes"
) -> DataFrame:
    """Report responses, failures, retries, bytes and maximum latency per entity and time window."""
    totals = responses.groupBy(window("requested_at", window_duration), "entity").agg(
        F.count("*").alias("responses"),
        count_if(~col("http_status").eqNullSafe(200)).alias("failures"),
        count_if(col("attempt") > 1).alias("retries"),
        F.sum(coalesce(_body_bytes(), lit(0))).alias("body_bytes"),
        F.max("elapsed_ms").alias("slowest_ms"),
    )
    return totals.select(col("window.start").alias("window_start"), *totals.columns[1:])


def fetch_time_model(responses: DataFrame) -> DataFrame:
    """Fit ``elapsed_ms = base_ms + ms_per_kb * size`` per entity by least squares and report RMSE.

    The sums of squares are exact integers, so a constant size or a perfect fit gives exactly zero.
    """
    x = _body_bytes().cast("decimal(12,0)")
    y = col("elapsed_ms").cast("decimal(12,0)")
    count = F.count("*")

    def scaled_covariance(left: Column, right: Column) -> Column:
        return (count * F.sum(left * right) - F.sum(left) * F.sum(right)).cast("double")

    xx = scaled_covariance(x, x)
    xy = scaled_covariance(x, y)
    yy = scaled_covariance(y, y)
    ms_per_byte = when(xx > 0, xy / xx).otherwise(0.0)
    scaled_sse = when(xx > 0, (xx * yy - xy * xy) / xx).otherwise(yy)
    return (
        responses.filter(
            (col("http_status") == 200) & col("body").isNotNull() & y.isNotNull()
        )
        .groupBy("entity")
        .agg(
            count.alias("responses"),
            ((F.sum(y) - ms_per_byte * F.sum(x)) / count).alias("base_ms"),
            (ms_per_byte * 1000).alias("ms_per_kb"),
            (sqrt(greatest(scaled_sse, lit(0.0))) / count).alias("rmse_ms"),
        )
    )


def _body_bytes() -> Column:
    return octet_length("body").cast("long")
