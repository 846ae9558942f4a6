"""Deduplicate or rank the rows of each key by version or arrival order.

Deduplication uses an aggregation rather than a window, so rows are partially aggregated before
the shuffle and hot keys do not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
)

from tideline.functions.columns import (
    all_not_null,
    as_struct,
    column,
    columns,
    other_columns,
)
from tideline.functions.rows import is_comparable
from tideline.operators import running

Order = Sequence[str | Column]


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Order = ()
) -> DataFrame:
    """Return the maximum row per key by ``order_by``, breaking ties by columns in schema order.

    Nulls sort lowest, and null keys are grouped like any other value.
    """
    return _select_row_per_key(df, keys, order_by, F.max, max_by)


def min_row_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the minimum row per key, using the same ordering as :func:`max_row_per_key`."""
    return _select_row_per_key(df, keys, order_by, F.min, min_by)


def keep_latest(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Keep the latest row per key. Rows with a null in the key identify no record and are kept."""
    has_key = all_not_null(keys)
    return max_row_per_key(df.filter(has_key), keys, order_by).unionByName(
        df.filter(~has_key)
    )


def delete_superseded(
    df: DataFrame, keys: Sequence[str], version_column: str
) -> DataFrame:
    """Return the rows left after deleting by the key and version of every row not ranked first.

    This reproduces a SQL ``DELETE ... USING`` over ``ROW_NUMBER()``, including its data loss: rows
    tied for latest are all deleted, and a null version outranks and deletes all non-null ones.
    Use it to preview the effect of such a statement; use :func:`keep_latest` to deduplicate safely.
    """
    sort_key = as_struct([column(version_column).isNull(), version_column])
    row_id = col("_number")
    row = struct(*columns(df.columns)).alias("row")
    retained_df = (
        df.filter(all_not_null(keys))
        .withColumn("_number", monotonically_increasing_id())
        .groupBy(*columns(keys))
        .agg(
            F.max(struct(sort_key, row_id, row)).alias("_highest"),
            max_by(row_id, struct(sort_key, -row_id)).alias("_lowest_number"),
        )
        # The top rank has no ties if its highest and lowest row IDs are equal.
        .filter(col("_highest._number") == col("_lowest_number"))
        .select("_highest.row.*")
    )
    is_deletable = all_not_null([*keys, version_column])
    return retained_df.filter(is_deletable).unionByName(df.filter(~is_deletable))


def rank_versions(
    df: DataFrame, keys: Sequence[str], version_column: str, arrival: str
) -> DataFrame:
    """Add ``version_rank``, starting at 1 for the latest row per key, with null versions last.

    Ties between duplicates are broken by the unique sequence number ``arrival``, earliest first.
    """
    numbered_df = running.with_window_columns(
        df,
        keys,
        [version_column, earliest_arrival_order(arrival)],
        {"_place": running.row_number(), "_size": running.group_size()},
    )
    rank = col("_size") - col("_place") + 1
    return numbered_df.withColumn("version_rank", rank).drop("_place", "_size")


def earliest_arrival_order(arrival: str) -> Column:
    """Return a sort key that is highest for the earliest arrival."""
    return bitwise_not(column(arrival))


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    agg_fn: Callable,
    agg_by_fn: Callable,
) -> DataFrame:
    value_columns = other_columns(df, keys)
    comparable_columns = [
        name for name in value_columns if is_comparable(df.schema[name].dataType)
    ]
    sort_key = struct(as_struct(order_by).alias("_order"), *columns(comparable_columns))
    if comparable_columns == value_columns:
        selected_row = agg_fn(sort_key)
    else:
        selected_row = agg_by_fn(struct(*columns(value_columns)), sort_key)
    return (
        df.groupBy(*columns(keys))
        .agg(selected_row.alias("_row"))
        .select(*columns(keys), "_row.*")
        .select(*columns(df.columns))
    )
