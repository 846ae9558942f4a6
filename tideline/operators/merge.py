"""Merge a staged batch into a target that is usually much larger.

If the batch's keys can be broadcast, the target is filtered without a shuffle. For larger batches,
only the staged keys and the target's keys from the same days are shuffled. Because loads overlap,
there are usually few new keys, and they can be broadcast to filter the batch.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import TimestampNTZType, TimestampType

from tideline.functions.columns import all_not_null, as_struct, column, columns
from tideline.operators.joins import (
    anti_join,
    fits_broadcast,
    find_missing_keys,
    semi_join,
)
from tideline.operators.latest import Order, max_row_per_key, keep_latest
from tideline.operators.normalize import union_batches
from tideline.session import checkpoint_df


def get_rows_to_insert(
    staged_df: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    null_safe: Collection[str] = (),
    small: bool | None = None,
) -> DataFrame:
    """Return the rows that ``MERGE ... WHEN NOT MATCHED THEN INSERT`` would insert.

    Staged duplicates are preserved, and nulls match only in the ``null_safe`` columns.
    Only the target's key columns are read. Pass ``small`` if it is already known whether the
    staged keys can be broadcast.
    """
    staged_keys_df = staged_df.select(*columns(keys))
    target_keys_df = target.select(*columns(keys))
    if small is None:
        small = fits_broadcast(staged_keys_df)
    if small:
        # The matched keys are a subset of the staged keys, so they can be broadcast too.
        matched_keys_df = semi_join(
            target_keys_df, staged_keys_df, null_safe, small=True
        ).distinct()
        return anti_join(staged_df, matched_keys_df, null_safe, small=True)
    new_keys_df = checkpoint_df(
        find_missing_keys(
            staged_keys_df,
            _filter_to_batch_days(staged_keys_df, target_keys_df),
            null_safe,
        )
    )
    return semi_join(staged_df, new_keys_df, null_safe=keys)


def merge_latest(
    target: DataFrame,
    staged_df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    prefer_staged: bool = True,
) -> DataFrame:
    """Return the latest row per key across both inputs, with the union of their columns.

    With ``prefer_staged``, ties resolve to the staged row, so it can backfill a new column for a
    version that was loaded without it. Otherwise the target row is kept.
    """
    combined_df = union_batches(
        [
            target.withColumn("_wins", lit(not prefer_staged)),
            staged_df.withColumn("_wins", lit(prefer_staged)),
        ]
    )
    return keep_latest(combined_df, keys, [*order_by, "_wins"]).drop("_wins")


def get_rows_to_upsert(
    staged_df: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    prefer_staged: bool,
    small: bool | None = None,
) -> DataFrame:
    """Return the staged rows with non-null keys that :func:`merge_latest` would keep.

    ``_replaces`` flags keys that already exist in the target. Only the target's key and ordering
    columns are read, and it is filtered to the staged keys before aggregation.
    """
    latest_staged_df = max_row_per_key(
        staged_df.filter(all_not_null(keys)), keys, order_by
    )
    target_versions_df = (
        semi_join(target, staged_df.select(*columns(keys)), small=small)
        .groupBy(*columns(keys))
        .agg(F.max(as_struct(order_by)).alias("_held"))
    )
    incoming = as_struct(order_by)
    existing = col("_held")
    return (
        latest_staged_df.join(target_versions_df, list(keys), "left")
        .filter(
            existing.isNull()
            | (incoming >= existing if prefer_staged else incoming > existing)
        )
        .select(*columns(staged_df.columns), existing.isNotNull().alias("_replaces"))
    )


def _filter_to_batch_days(
    staged_keys_df: DataFrame, target_keys_df: DataFrame
) -> DataFrame:
    """Filter target keys to the batch's days. Distinct dates are always few enough to broadcast."""
    for field in staged_keys_df.schema:
        if isinstance(field.dataType, TimestampNTZType | TimestampType):
            day = column(field.name).cast("date").alias("_day")
            days_df = staged_keys_df.select(day).distinct()
            target_keys_df = semi_join(
                target_keys_df.select("*", day), days_df, ["_day"], small=True
            ).drop("_day")
    return target_keys_df
