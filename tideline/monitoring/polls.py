"""Reports on landed polls, whose rows have a poll time ``poll_at`` and arrival sequence ``seq``.

Plain window functions here run over aggregates with one row per poll, so partition size grows with
elapsed time (two polls a day) rather than data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lead, substring_index

from tideline.functions.columns import all_not_null, as_struct, column, columns
from tideline.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    days_before,
    seconds_between,
    format_timestamp,
)
from tideline.operators import running
from tideline.operators.filters import is_recent
from tideline.spec import LOOKBACK_DAYS, TableSpec


def poll_overlap(polls: DataFrame, spec: TableSpec) -> DataFrame:
    """Count the new records, new versions and re-read rows in each poll."""
    has_keys = all_not_null(spec.keys)
    first_poll = F.min("poll_at").alias("poll_at")
    versions = polls.filter(has_keys).groupBy(*columns(spec.match_keys)).agg(first_poll)
    # This window has one row per record and poll, regardless of the number of versions.
    first_seen_at = F.min("poll_at").over(Window.partitionBy(*columns(spec.keys)))
    new_counts = (
        versions.groupBy(*columns(spec.keys), "poll_at")
        .agg(count("*").alias("versions"))
        .withColumn("is_first", col("poll_at") == first_seen_at)
        .groupBy("poll_at")
        .agg(
            count_if("is_first").alias("new_records"),
            F.sum("versions").alias("new_versions"),
        )
    )
    reread = col("rows_extracted") - col("keyless_rows") - col("new_versions")
    return (
        polls.groupBy("poll_at")
        .agg(
            count("*").alias("rows_extracted"),
            count_if(~has_keys).alias("keyless_rows"),
        )
        .join(new_counts, "poll_at", "left")
        .fillna(0)
        .withColumns(
            {"reread_rows": reread, "reread_share": reread / col("rows_extracted")}
        )
    )


def tenant_freshness(
    polls: DataFrame, spec: TableSpec, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Report when each tenant was last seen and its gaps up to the latest poll of any tenant.

    ``long_gaps`` counts gaps longer than the lookback window, during which changes may be lost.
    """
    tenant = column(spec.keys[0])
    tenant_polls = polls.groupBy(tenant, "poll_at").agg(
        F.max(column(spec.version)).alias("changed_at")
    )
    latest_poll = polls.agg(F.max("poll_at")).scalar()
    next_poll = lead("poll_at").over(Window.partitionBy(tenant).orderBy("poll_at"))
    return (
        tenant_polls.filter(tenant.isNotNull())
        .withColumn(
            "gap", seconds_between(col("poll_at"), coalesce(next_poll, latest_poll))
        )
        .groupBy(tenant)
        .agg(
            count("*").alias("poll_count"),
            F.max("poll_at").alias("last_poll_at"),
            F.max("changed_at").alias("newest_change_at"),
            (F.max("gap").cast("double") / SECONDS_PER_HOUR).alias("longest_gap_hours"),
            count_if(col("gap") > lookback_days * SECONDS_PER_DAY).alias("long_gaps"),
        )
    )


def poll_effects(polls: DataFrame, spec: TableSpec) -> DataFrame:
    """Count each poll's upsert outcomes against an initially empty latest-version replica.

    The target's version before a poll is the maximum across earlier polls, so all polls are
    counted in a single pass instead of one merge per poll.
    """
    source_version = as_struct([F.max(column(spec.version))]).alias("offer")
    key_window = Window.partitionBy(*columns(spec.keys)).orderBy("poll_at")
    target_version = F.max("offer").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merge_counts = (
        polls.groupBy(*columns(spec.keys), "poll_at")
        .agg(source_version, count("*").alias("rows"))
        .withColumn("held", target_version)
        .groupBy("poll_at")
        .agg(
            F.sum("rows").alias("rows_extracted"),
            count_if(col("held").isNull()).alias("ids_inserted"),
            count_if(col("offer") > col("held")).alias("ids_updated"),
            count_if(col("offer") == col("held")).alias("ids_unchanged"),
            count_if(col("offer") < col("held")).alias("ids_stale"),
        )
    )
    return merge_counts.withColumn(
        "target_rows", F.sum("ids_inserted").over(Window.orderBy("poll_at"))
    )


def lookback_cutoffs(
    polls: DataFrame, spec: TableSpec, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Report each poll's cutoff in SQL and OData format, with row counts relative to it.

    ``only_created`` counts rows that qualify by creation time alone; ``too_old`` counts rows that
    the source filter should have excluded.
    """
    cutoff = days_before(col("poll_at"), lookback_days)
    in_lookback = is_recent(spec, cutoff).eqNullSafe(True)
    recently_changed = (column(spec.version) >= cutoff).eqNullSafe(True)
    return polls.groupBy("poll_at").agg(
        substring_index(format_timestamp(cutoff), ".", 1).alias("sql_cutoff"),
        format_timestamp(cutoff, separator="T").alias("odata_cutoff"),
        count("*").alias("row_count"),
        count_if(in_lookback & ~recently_changed).alias("only_created"),
        count_if(~in_lookback).alias("too_old"),
    )


def clock_leads(polls: DataFrame, spec: TableSpec) -> DataFrame:
    """Report tenants with changes dated after the poll, and their maximum clock skew in hours.

    After a fast clock is corrected, the tenant's next changes look older than those already stored.
    """
    skew_seconds = seconds_between(col("poll_at"), column(spec.version))
    return (
        polls.filter(all_not_null([spec.keys[0], spec.version]))
        .groupBy(column(spec.keys[0]))
        .agg(
            count("*").alias("dated_rows"),
            count_if(skew_seconds > 0).alias("future_rows"),
            (F.max(skew_seconds).cast("double") / SECONDS_PER_HOUR).alias("lead_hours"),
        )
        .filter(col("future_rows") > 0)
    )


def out_of_order_versions(polls: DataFrame, spec: TableSpec) -> DataFrame:
    """Return versions that first arrived after a newer one, which last-write-wins mishandles."""
    valid_rows = polls.filter(all_not_null(spec.match_keys)).select(
        *columns(spec.match_keys), "seq"
    )
    arrivals = valid_rows.groupBy(*columns(spec.match_keys)).agg(
        F.min("seq").alias("seq")
    )
    window_cols = {"overtaken_by": running.max_before(column(spec.version))}
    return running.with_window_columns(
        arrivals, spec.keys, ["seq"], window_cols, sample_from=valid_rows
    ).filter(col("overtaken_by") > column(spec.version))
