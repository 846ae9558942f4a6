"""Reconcile a replica with its source.

Each side is first reduced to one row per key, so the joins stay one-to-one even with duplicate
keys and reuse the partitioning of those aggregations.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    md5,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
)

from tideline.functions.columns import (
    all_not_null,
    any_of,
    column,
    columns,
    is_newer,
    other_columns,
    shared_columns,
)
from tideline.functions.rows import fingerprint
from tideline.functions.times import SECONDS_PER_DAY, timestamp_ntz_lit, seconds_between
from tideline.spec import TableSpec


def reconcile_current(
    source: DataFrame, target: DataFrame, spec: TableSpec
) -> DataFrame:
    """Classify mismatched keys as ``missing``, ``extra``, ``stale``, ``ahead`` or ``differs``.

    ``differs`` means that the versions match but the values do not. Source keys must be unique;
    each is compared with its latest target row.
    """
    compare_cols = _get_comparison_columns(source, target, spec)
    source_row = col("source")
    target_row = col("target")
    is_matched = source_row.isNotNull() & target_row.isNotNull()
    changed_cols = [when(_column_differs(name), name.lower()) for name in compare_cols]
    finding = (
        when(target_row.isNull(), "missing")
        .when(source_row.isNull(), "extra")
        .when(is_newer(source_row[spec.version], target_row[spec.version]), "stale")
        .when(is_newer(target_row[spec.version], source_row[spec.version]), "ahead")
        .when(any_of(map(_column_differs, compare_cols)), "differs")
    )
    return (
        _pair_rows_by_key(source, target, spec)
        .select(
            *columns(spec.keys),
            finding.alias("finding"),
            source_row[spec.version].alias("source_version"),
            target_row[spec.version].alias("target_version"),
            when(is_matched, concat_ws(",", *changed_cols)).alias("changed_columns"),
        )
        .filter(col("finding").isNotNull())
    )


def plan_repairs(source: DataFrame, target: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the ``insert``, ``update`` or ``delete`` needed per key, with the row to write.

    The source takes precedence even if it is older. Target-only columns keep their latest value.
    """
    compare_cols = _get_comparison_columns(source, target, spec)
    source_row = col("source")
    target_row = col("target")
    repair = (
        when(target_row.isNull(), "insert")
        .when(source_row.isNull(), "delete")
        .when(
            (col("target_rows") > 1) | any_of(map(_column_differs, compare_cols)),
            "update",
        )
    )
    output_cols = [
        (
            source_row[name]
            if name in compare_cols
            else when(source_row.isNotNull(), target_row[name])
        ).alias(name)
        for name in other_columns(target, spec.keys)
    ]
    return (
        _pair_rows_by_key(source, target, spec)
        .select(
            *columns(spec.keys),
            repair.alias("repair"),
            coalesce("target_rows", lit(0)).alias("rows_replaced"),
            *output_cols,
        )
        .filter(col("repair").isNotNull())
    )


def compute_key_range_digests(
    df: DataFrame, key: str, compare_cols: Sequence[str], width: int
) -> DataFrame:
    """Compute a row count and a 128-bit digest for each range of ``width`` keys.

    The digest sums row hashes, so it is order-independent but, unlike XOR, detects duplicate rows.
    """
    df = df.filter(column(key).isNotNull()).select(*columns([key, *compare_cols]))
    hash_sums = [
        F.sum(hash_col.cast("decimal(38,0)")) for hash_col in fingerprint(df.schema)
    ]
    range_start = column(key) - pmod(column(key), lit(width))
    return df.groupBy(range_start.alias("range_start")).agg(
        count("*").alias("rows"),
        md5(concat_ws(":", count("*"), *hash_sums)).alias("digest"),
    )


def reconcile_key_ranges(
    source: DataFrame,
    target: DataFrame,
    key: str,
    compare_cols: Sequence[str],
    width: int,
) -> DataFrame:
    """Compare digests per key range so that only mismatched ranges need to be re-read."""

    def compute_digests(df: DataFrame, prefix: str) -> DataFrame:
        digests_df = compute_key_range_digests(df, key, compare_cols, width)
        return digests_df.toDF("range_start", f"{prefix}_rows", f"{prefix}_digest")

    joined_df = compute_digests(source, "source").join(
        compute_digests(target, "target"), "range_start", "full"
    )
    return joined_df.select(
        "range_start",
        coalesce("source_rows", lit(0)).alias("source_rows"),
        coalesce("target_rows", lit(0)).alias("target_rows"),
        col("source_digest").eqNullSafe(col("target_digest")).alias("in_sync"),
        "source_digest",
        "target_digest",
    )


def reconcile_tenants(
    export_df: DataFrame, history_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Compute the share of each tenant's live records that are up to date in the history table."""
    is_live = col("exported").isNotNull() & col("removed_at").isNull()
    in_history = col("held_rows").isNotNull()
    is_stale = is_newer(col("source_version"), col("last_changed_at"))
    tenant_counts_df = (
        _aggregate_export_by_key(export_df, spec)
        .join(_aggregate_history_by_key(history_df, spec), list(spec.keys), "full")
        .filter(is_live | in_history)
        .groupBy(column(spec.keys[0]))
        .agg(
            count_if(is_live).alias("live_records"),
            count_if(in_history).alias("held_records"),
            count_if(is_live & ~in_history).alias("missing_records"),
            count_if(is_live & in_history & is_stale).alias("behind_records"),
            count_if(in_history & ~is_live).alias("surplus_records"),
        )
    )
    covered_count = col("live_records") - col("missing_records") - col("behind_records")
    return tenant_counts_df.withColumn(
        "coverage", try_divide(covered_count, "live_records")
    )


def find_source_deletions(
    export_df: DataFrame, history_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return history records that a full export shows were deleted at the source.

    ``reason`` is ``removed`` for soft deletes and ``vanished`` for keys absent from the export.
    """
    reason = when(col("exported").isNull(), "vanished").when(
        col("removed_at").isNotNull(), "removed"
    )
    return (
        _aggregate_history_by_key(history_df, spec)
        .join(_aggregate_export_by_key(export_df, spec), list(spec.keys), "left")
        .select(
            *columns(spec.keys),
            reason.alias("reason"),
            "removed_at",
            "held_rows",
            "last_changed_at",
        )
        .filter(col("reason").isNotNull())
    )


def compute_lookback_coverage(
    source: DataFrame,
    target: DataFrame,
    spec: TableSpec,
    run_at: datetime,
    max_days: int = 30,
) -> DataFrame:
    """Count extracted rows and captured and missed changes for each lookback up to ``max_days``.

    Each row is counted once, in the bucket of the shortest lookback window that includes it. The
    totals for each window are then summed from this small histogram.
    """
    target_keys_df = _aggregate_history_by_key(target, spec)
    is_pending = col("held_rows").isNull() | is_newer(
        column(spec.version), col("last_changed_at")
    )
    age_seconds = seconds_between(
        greatest(column(spec.created), column(spec.version)), timestamp_ntz_lit(run_at)
    )
    age_days = ceil(ceil(age_seconds) / SECONDS_PER_DAY)
    histogram_df = (
        source.join(target_keys_df, list(spec.keys), "left")
        .groupBy(greatest(lit(1), least(age_days, lit(max_days + 1))).alias("days"))
        .agg(count("*").alias("rows"), count_if(is_pending).alias("pending"))
        .agg(collect_list(struct("days", "rows", "pending")).alias("tallies"))
    )

    def sum_buckets(name: str, in_window: bool) -> Column:
        def add_bucket(acc: Column, bucket: Column) -> Column:
            bucket_in_window = bucket["days"] <= col("lookback_days")
            return acc + when(bucket_in_window == in_window, bucket[name]).otherwise(0)

        return aggregate("tallies", lit(0).cast("long"), add_bucket)

    lookback_days = explode(sequence(lit(1), lit(max_days)))
    return histogram_df.withColumn("lookback_days", lookback_days).select(
        "lookback_days",
        sum_buckets("rows", in_window=True).alias("rows_extracted"),
        sum_buckets("pending", in_window=True).alias("pending_caught"),
        sum_buckets("pending", in_window=False).alias("pending_missed"),
    )


def _get_comparison_columns(
    source: DataFrame, target: DataFrame, spec: TableSpec
) -> list[str]:
    common_cols = shared_columns(target, source)
    return [name for name in other_columns(target, spec.keys) if name in common_cols]


def _column_differs(name: str) -> Column:
    return ~col("source")[name].eqNullSafe(col("target")[name])


def _pair_rows_by_key(
    source: DataFrame, target: DataFrame, spec: TableSpec
) -> DataFrame:
    """Full outer join source rows to each key's latest target row and ``target_rows`` count."""
    has_key = all_not_null(spec.keys)
    source_row = struct(*columns(_get_comparison_columns(source, target, spec)))
    target_row = struct(
        column(spec.version).alias("_age"), *columns(other_columns(target, spec.keys))
    )
    target_by_key_df = (
        target.filter(has_key)
        .groupBy(*columns(spec.keys))
        .agg(F.max(target_row).alias("target"), count("*").alias("target_rows"))
    )
    source_by_key_df = source.filter(has_key).select(
        *columns(spec.keys), source_row.alias("source")
    )
    return source_by_key_df.join(target_by_key_df, list(spec.keys), "full")


def _aggregate_history_by_key(history_df: DataFrame, spec: TableSpec) -> DataFrame:
    return (
        history_df.filter(all_not_null(spec.keys))
        .groupBy(*columns(spec.keys))
        .agg(
            count("*").alias("held_rows"),
            F.max(column(spec.version)).alias("last_changed_at"),
        )
    )


def _aggregate_export_by_key(export_df: DataFrame, spec: TableSpec) -> DataFrame:
    return (
        export_df.filter(all_not_null(spec.keys))
        .groupBy(*columns(spec.keys))
        .agg(
            count("*").alias("exported"),
            F.max(column(spec.version)).alias("source_version"),
            F.min(column(spec.removed)).alias("removed_at"),
        )
    )
