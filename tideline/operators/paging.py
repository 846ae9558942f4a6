"""Split ordered rows into pages and key ranges without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit

from tideline.functions.columns import as_struct, column
from tideline.operators import running
from tideline.operators.skew import compute_even_boundaries
from tideline.spec import PAGE_ROWS

# This sample size keeps the error in each range's share of rows within about 0.1%.
RANGE_SAMPLE_SIZE = 200_000
# Each counting pass in offset_limit splits the rows into this many slices and keeps about one.
NARROWING_SLICES = 1_024
NARROWING_SAMPLE_SIZE = 16 * NARROWING_SLICES


def paginate(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    page_rows: int = PAGE_ROWS,
) -> DataFrame:
    """Add a zero-based ``record_no`` within each group, plus ``page_no`` and ``page_rows``."""
    numbered_df = running.with_window_columns(
        df,
        partition_by,
        order_by,
        {"_place": running.row_number(), "_size": running.group_size()},
    )
    page_no = expr(f"(_place - 1) div {page_rows:d}")
    return numbered_df.withColumns(
        {
            "record_no": col("_place") - 1,
            "page_no": page_no,
            "page_rows": least(lit(page_rows), col("_size") - page_no * page_rows),
        }
    ).drop("_place", "_size")


def offset_limit(
    df: DataFrame,
    order_by: Sequence[str],
    offset: int,
    limit: int = PAGE_ROWS,
    slack_rows: int = 1_000_000,
) -> DataFrame:
    """Return up to ``limit`` rows starting at ``offset``, with their position as ``record_no``.

    ``orderBy().offset().limit()`` sends ``offset + limit`` rows from every partition to one task.
    Instead, counting passes over the sort columns narrow the input to the requested range plus
    about ``slack_rows``, so only those rows are shuffled, regardless of the offset.
    """
    sort_key = as_struct(order_by)
    skipped_rows, remaining_rows = 0, df.count()
    while remaining_rows > limit + slack_rows:
        boundaries = compute_even_boundaries(
            df, sort_key, NARROWING_SLICES, NARROWING_SAMPLE_SIZE
        )
        slice_sizes = sorted(
            boundaries.with_slice(df, sort_key, "_slice")
            .groupBy("_slice")
            .count()
            .collect()
        )
        slice_ids, rows_before, rows_within = _find_overlapping_slices(
            slice_sizes, offset - skipped_rows, limit
        )
        if rows_within == remaining_rows:
            break
        df = df.filter(
            boundaries.in_slices(sort_key, slice_ids[0], slice_ids[-1])
            if slice_ids
            else lit(False)
        )
        skipped_rows = skipped_rows + rows_before
        remaining_rows = rows_within

    numbered_df = running.with_window_columns(
        df, [], order_by, {"_place": running.row_number()}
    )
    return (
        numbered_df.withColumn("record_no", col("_place") - 1 + skipped_rows)
        .drop("_place")
        .filter(col("record_no").between(offset, offset + limit - 1))
    )


def balanced_key_ranges(df: DataFrame, key: str, ranges: int) -> DataFrame:
    """Split a unique key into ranges with nearly equal row counts, regardless of its distribution.

    Boundaries are sampled keys, because a quantile sketch would lose precision on 64-bit IDs.
    Row counts are computed over the full input.
    """
    keys_df = df.select(column(key)).filter(column(key).isNotNull())
    boundaries = compute_even_boundaries(
        keys_df, column(key), ranges, RANGE_SAMPLE_SIZE
    )
    return (
        boundaries.with_slice(keys_df, column(key), "range_no")
        .groupBy("range_no")
        .agg(
            F.min(column(key)).alias("first_id"),
            F.max(column(key)).alias("last_id"),
            count("*").alias("row_count"),
        )
    )


def _find_overlapping_slices(
    slice_sizes: list[tuple[int, int]], offset: int, limit: int
) -> tuple[list[int], int, int]:
    """Return the slices overlapping the requested range, and the row counts before and in them."""
    slice_ids, rows_before, rows_within = [], 0, 0
    for slice_id, size in slice_sizes:
        start = rows_before + rows_within
        if start + size <= offset:
            rows_before += size
        elif start < offset + limit:
            slice_ids.append(slice_id)
            rows_within += size
    return slice_ids, rows_before, rows_within
