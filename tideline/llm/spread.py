"""Skew-resistant helpers for joins, row numbering and sampling."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    xxhash64,
)

from tideline.functions.rows import estimate_row_bytes
from tideline.llm.texts import sanitize_text
from tideline.operators.joins import broadcast_limit
from tideline.session import checkpoint_df, create_small_df

ROWS_PER_TASK = 1_000_000
ROW_BITS = 33


@dataclass(frozen=True)
class LookupTable:
    """A checkpointed table with one row per key, plus its row ``count`` and ``size`` in bytes."""

    rows: DataFrame
    count: int
    size: int

    @classmethod
    def of(cls, df: DataFrame) -> LookupTable:
        materialized_df = checkpoint_df(df)
        count, size = materialized_df.agg(
            F.count("*"), F.sum(estimate_row_bytes(materialized_df.schema))
        ).first()
        return cls(materialized_df, count, size or 0)

    def renamed(self, *names: str) -> LookupTable:
        return replace(self, rows=self.rows.toDF(*names))

    def attach_to(self, df: DataFrame, salt_by: str) -> DataFrame:
        """Left-join this table to ``df``, by broadcast if it fits, else with :func:`salted_join`."""
        if self.size <= broadcast_limit(df.sparkSession):
            return df.join(broadcast(self.rows), self.rows.columns[0], "left")
        return salted_join(df, self.rows, salt_by)


def salted_join(df: DataFrame, table: DataFrame, salt_by: str) -> DataFrame:
    """Left-join ``table`` to ``df``. The join key is the table's first column and must be unique.

    ``df`` is salted by ``salt_by``, which must vary within a key. Each row of ``table`` is
    replicated only for the salts that occur with its key.
    """
    join_key = table.columns[0]
    n_salts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumn("_salt", pmod(xxhash64(salt_by), lit(n_salts)))
    replicated_df = (
        salted_df.select(join_key, "_salt")
        .distinct()
        .join(table.hint("merge"), join_key)
    )
    return salted_df.join(
        replicated_df.hint("merge"), [join_key, "_salt"], "left"
    ).drop("_salt")


def with_row_ids(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` with a unique ``_row`` id to distinguish duplicate rows and null ids."""
    return checkpoint_df(df.withColumn("_row", monotonically_increasing_id()))


def with_global_row_number(
    df: DataFrame, output_col: str, *order_by: str | Column
) -> DataFrame:
    """Add a zero-based global row number in parallel. ``order_by`` must have no ties.

    Range partitions are sorted independently and checkpointed; only their row counts are collected.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = checkpoint_df(
        sorted_df.withColumn("_place", monotonically_increasing_id())
    )
    indexed_df = indexed_df.withColumn("_range", shiftright("_place", ROW_BITS))
    counts = dict(sorted(indexed_df.groupBy("_range").count().collect()))
    offsets = [
        {"_range": partition_id, "_shift": start - (partition_id << ROW_BITS)}
        for partition_id, start in zip(
            counts, accumulate(counts.values(), initial=0), strict=False
        )
    ]
    offsets_df = create_small_df(df.sparkSession, offsets, "_range long, _shift long")
    return (
        indexed_df.join(broadcast(offsets_df), "_range")
        .withColumn(output_col, col("_place") + col("_shift"))
        .drop("_range", "_place", "_shift")
    )


def task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of tasks for ``n_rows`` narrow rows, at least the default parallelism."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_TASK))


def limit_partitions(df: DataFrame, max_rows: int) -> DataFrame:
    """Coalesce a DataFrame of at most ``max_rows`` narrow rows to :func:`task_count` partitions."""
    return df.coalesce(task_count(df.sparkSession, max_rows))


def sample_texts(docs: DataFrame, text: str, sample_size: int) -> DataFrame:
    """Sample the distinct texts of about ``sample_size`` documents, independent of partitioning."""
    sample_modulus = math.ceil(max(docs.count(), 1) / sample_size)
    texts_df = docs.select(sanitize_text(text).alias("text"))
    return texts_df.filter(pmod(xxhash64("text"), lit(sample_modulus)) == 0).distinct()
