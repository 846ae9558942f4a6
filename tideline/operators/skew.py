"""Detect skewed keys with too many rows for one task, and compute range boundaries to split them.

Both are estimated from a bounded-size sample. The sample only affects how work is distributed
across tasks; every row is processed regardless.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    floor,
    get,
    least,
    lit,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tideline.functions.columns import as_struct

MIN_SLICES = 16
MAX_SLICES = 4_096
SAMPLES_PER_SLICE = 32
SAMPLE_SEED = 1


@dataclass(frozen=True)
class SliceBoundaries:
    """``count`` ascending boundaries that split an ordered domain into slices.

    They are stored in a single-row local table, so they are stable across task retries.
    """

    table: DataFrame
    count: int

    def with_slice(self, df: DataFrame, value: Column, output_col: str) -> DataFrame:
        """Add the slice index: the number of boundaries at or below ``value``, or 0 if it is null.

        The binary search is unrolled because Spark generates code for projections but not lambdas.
        Each step references the previous one only twice, as the optimizer inlines every reference.
        """
        df = df.withColumns({output_col: lit(0), "_point": value})
        boundaries = self.table.scalar()
        for power in reversed(range(self.count.bit_length())):
            step = 1 << power
            should_advance = get(boundaries, col(output_col) + (step - 1)) <= col(
                "_point"
            )
            df = df.withColumn(
                output_col, col(output_col) + when(should_advance, step).otherwise(0)
            )
        return df.drop("_point")

    def in_slices(self, value: Column, first: int, last: int) -> Column:
        """Return whether ``value`` falls in slices ``first`` through ``last``, inclusive."""
        within_lower_bound = value >= self._cut(first - 1) if first > 0 else lit(True)
        within_upper_bound = value < self._cut(last) if last < self.count else lit(True)
        return within_lower_bound & within_upper_bound

    def _cut(self, index: int) -> Column:
        return self.table.select(col("cuts")[index]).scalar()


@dataclass(frozen=True)
class HotGroups:
    """Skewed groups that fill at least half a slice, and the boundaries (``cuts``) that split them.

    ``has_hot_ties`` is true if that many rows also tie on sort order, so no boundary can split them.
    """

    contains_row: Column
    cuts: SliceBoundaries
    has_hot_ties: bool


def slice_count(df: DataFrame) -> int:
    """Return the number of slices to split ``df`` into: about two per shuffle partition."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(MAX_SLICES, max(MIN_SLICES, 2 * shuffle_partitions))


def sort_key(
    group_by: Sequence[str | Column], order_by: Sequence[str | Column]
) -> Column:
    """Build the sort key to compare against the boundaries from :func:`find_hot_groups`."""
    return struct(
        as_struct(group_by).alias("group"), as_struct(order_by).alias("order")
    )


def find_hot_groups(
    df: DataFrame,
    group_by: Sequence[str | Column],
    order_by: Sequence[str | Column] = (),
) -> HotGroups | None:
    """Return the skewed values of ``group_by``, including null, or ``None`` if there are none."""
    sample_df = _sorted_sample(
        df, sort_key(group_by, order_by), slice_count(df) * SAMPLES_PER_SLICE
    )
    boundaries, (group_hashes, hot_tie_count) = _collect_boundaries(
        sample_df,
        _slice_starts(lambda start, earlier: start["group"] == earlier["group"]),
        array_distinct(transform("cuts", lambda boundary: xxhash64(boundary["group"]))),
        F.size(_slice_starts(lambda start, earlier: start == earlier)),
    )
    if not group_hashes:
        return None
    return HotGroups(
        xxhash64(as_struct(group_by)).isin(group_hashes), boundaries, hot_tie_count > 0
    )


def compute_even_boundaries(
    df: DataFrame, value: Column, num_slices: int, sample_size: int
) -> SliceBoundaries:
    """Compute boundaries for ``num_slices`` near-equal slices, capped at one slice per row."""
    size = F.size("points").cast("long")

    def get_slice_index(index: Column) -> Column:
        return floor(index * least(size, lit(num_slices)) / size)

    boundaries = F.filter(
        "points", lambda _, i: (i > 0) & (get_slice_index(i) > get_slice_index(i - 1))
    )
    return _collect_boundaries(_sorted_sample(df, value, sample_size), boundaries)[0]


def _sorted_sample(df: DataFrame, value: Column, sample_size: int) -> DataFrame:
    """Sample about ``sample_size`` values into a single row with an ascending ``points`` array."""
    fraction = min(1.0, sample_size / max(df.count(), 1))
    sample_df = df.select(value.alias("point")).sample(fraction, SAMPLE_SEED)
    return sample_df.agg(sort_array(collect_list("point")).alias("points"))


def _slice_starts(predicate: Callable[[Column, Column], Column]) -> Column:
    """Return the sampled slice starts satisfying ``predicate(value, value half a slice earlier)``."""

    def is_slice_start(value: Column, index: Column) -> Column:
        earlier = get("points", index - SAMPLES_PER_SLICE // 2)
        return (
            (index > 0) & (index % SAMPLES_PER_SLICE == 0) & predicate(value, earlier)
        )

    return F.filter("points", is_slice_start)


def _collect_boundaries(
    sample_df: DataFrame, boundaries: Column, *stats: Column
) -> tuple[SliceBoundaries, list]:
    """Collect a sample's ``boundaries`` and any additional ``stats`` in a single Spark job."""
    stats_struct = as_struct([F.size("cuts"), *stats]).alias("about")
    summary_df = sample_df.withColumn("cuts", boundaries).select("cuts", stats_struct)
    arrow_table = summary_df.toArrow()
    count, *stat_values = arrow_table["about"][0].as_py().values()
    boundaries_df = sample_df.sparkSession.createDataFrame(
        arrow_table.select(["cuts"]), summary_df.schema[:1]
    )
    return SliceBoundaries(boundaries_df, count), stat_values
