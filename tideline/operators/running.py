"""Skew-tolerant window functions for groups of any size.

A standard window sorts each group in one task. Here, hot groups are range-partitioned into slices
by sort key. The window runs within each slice, and a one-row summary per slice carries state
between slices. The data is shuffled once, and without hot groups the plan is a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from tideline.functions.columns import as_struct, column
from tideline.operators.skew import find_hot_groups, sort_key
from tideline.session import checkpoint_df


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be computed per slice and then combined."""

    within_slice: Callable[[WindowSpec], Column]
    slice_summary: Column
    across_slices: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def row_number() -> SlicedWindowFunction:
    """Compute the one-based row number within the group."""
    return SlicedWindowFunction(
        lambda window: F.row_number().over(window).cast("long"),
        count("*"),
        lambda counts, window: F.sum(counts).over(_preceding_frame(window)),
        lambda local, carryover: local + coalesce(carryover, lit(0)),
    )


def group_size() -> SlicedWindowFunction:
    """Count the rows in the group."""
    return SlicedWindowFunction(
        lambda window: count("*").over(_unbounded_frame(window)),
        count("*"),
        lambda counts, window: F.sum(counts).over(_unbounded_frame(window)),
        lambda local, carryover: coalesce(carryover, local),
    )


def lag(*values: Column) -> SlicedWindowFunction:
    """Return a struct of ``values`` from the previous row, or null for a group's first row."""
    row = struct(*values)
    return SlicedWindowFunction(
        lambda window: F.lag(row).over(window),
        max_by(row, "_order"),
        lambda last_rows, window: F.lag(last_rows).over(window),
        coalesce,
    )


def lead(*values: Column) -> SlicedWindowFunction:
    """Return a struct of ``values`` from the next row, or null for a group's last row."""
    row = struct(*values)
    return SlicedWindowFunction(
        lambda window: F.lead(row).over(window),
        min_by(row, "_order"),
        lambda first_rows, window: F.lead(first_rows).over(window),
        coalesce,
    )


def max_before(value: Column) -> SlicedWindowFunction:
    """Compute the maximum non-null ``value`` over the preceding rows in the group."""
    return SlicedWindowFunction(
        lambda window: F.max(value).over(_preceding_frame(window)),
        F.max(value),
        lambda maxima, window: F.max(maxima).over(_preceding_frame(window)),
        greatest,
    )


def with_window_columns(
    df: DataFrame,
    partition_by: Sequence[str | Column],
    order_by: Sequence[str | Column],
    functions: Mapping[str, SlicedWindowFunction],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add a column per function over ``partition_by``, in ascending ``order_by`` with nulls first.

    If ``df`` is an aggregate with one row per partition and sort key, pass its input as
    ``sample_from``. Hot groups are then detected there, so the aggregate is computed only once.
    """
    partition_by = [column(item) for item in partition_by] or [lit("all rows")]
    order_by = [column(item) for item in order_by]
    hot_groups = find_hot_groups(
        df if sample_from is None else sample_from, partition_by, order_by
    )
    if hot_groups is None:
        return _apply_within_slices(
            df, Window.partitionBy(*partition_by).orderBy(*order_by), functions
        )
    if hot_groups.has_hot_ties and sample_from is None:
        indexed_df = checkpoint_df(df.withColumn("_tie", monotonically_increasing_id()))
        return with_window_columns(
            indexed_df, partition_by, [*order_by, "_tie"], functions, indexed_df
        ).drop("_tie")

    sliced_df = hot_groups.cuts.with_slice(
        df, when(hot_groups.contains_row, sort_key(partition_by, order_by)), "_slice"
    )
    if sample_from is not None:
        sliced_df = checkpoint_df(sliced_df)
    # Safe to broadcast: at most two rows per slice boundary, and the boundary count is capped.
    carryover_df = broadcast(
        _compute_slice_carryover(
            sliced_df.filter(hot_groups.contains_row), partition_by, order_by, functions
        )
    )
    combined_columns = {
        name: function.combine(col(name), col("_carried")[name])
        for name, function in functions.items()
    }
    return (
        _apply_within_slices(
            sliced_df,
            Window.partitionBy(*partition_by, "_slice").orderBy(*order_by),
            functions,
        )
        .withColumn("_group", as_struct(partition_by))
        .join(carryover_df, ["_group", "_slice"], "left")
        .withColumns(combined_columns)
        .drop("_group", "_slice", "_carried")
    )


def _apply_within_slices(
    df: DataFrame, window: WindowSpec, functions: Mapping[str, SlicedWindowFunction]
) -> DataFrame:
    return df.withColumns(
        {name: function.within_slice(window) for name, function in functions.items()}
    )


def _compute_slice_carryover(
    hot_df: DataFrame,
    partition_by: list[Column],
    order_by: list[Column],
    functions: Mapping[str, SlicedWindowFunction],
) -> DataFrame:
    """Compute the state that each slice of a hot group needs from the group's other slices."""
    summaries_df = (
        hot_df.withColumn("_order", as_struct(order_by))
        .groupBy(as_struct(partition_by).alias("_group"), "_slice")
        .agg(
            *[
                function.slice_summary.alias(name)
                for name, function in functions.items()
            ]
        )
    )
    window = Window.partitionBy("_group").orderBy("_slice")
    carryover_columns = [
        function.across_slices(col(name), window).alias(name)
        for name, function in functions.items()
    ]
    return summaries_df.select(
        "_group", "_slice", struct(*carryover_columns).alias("_carried")
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
