"""Build size-balanced shards with best-fit-decreasing bin packing, without splitting groups."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    lit,
    octet_length,
    sha2,
    unhex,
)

from tideline.functions.columns import column
from tideline.llm.best_fit import (
    BinAssignment,
    best_fit_decreasing,
    find_min_capacity_packing,
)
from tideline.llm.spread import (
    LookupTable,
    with_global_row_number,
    salted_join,
    with_row_ids,
)
from tideline.llm.texts import passthrough_columns
from tideline.session import checkpoint_df

OUTPUT_COLUMNS = ("size", "shard", "slot")


def assign_shards(
    docs: DataFrame,
    capacity: int | None = None,
    shards: int | None = None,
    group: str = "text",
    text: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each document's ``keep`` columns, ``size``, ``shard`` and ``slot`` within the shard.

    Pass either ``capacity`` (bytes per shard) to heuristically minimize the shard count, or
    ``shards`` to find the smallest capacity that needs at most that many. ``size`` is the text's
    UTF-8 byte length plus one. Rows with the same ``group`` value get adjacent slots in one shard;
    a group exceeding the capacity gets its own shard. Shards and slots are consecutive from 0.

    Only the histogram of group sizes is collected to the driver. The distinct sizes sum to at most
    the corpus size, so the histogram has at most sqrt(2 * corpus bytes) entries.

    Null texts and groups are treated as empty. Equal-sized groups are ordered by digest, and rows
    within a group by ``keep``, nulls first. Duplicate rows each get a slot. With too few groups the
    last shards stay empty, and empty input gives empty output. An output column replaces a ``keep``
    column of the same name.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    keep_cols = passthrough_columns(keep, OUTPUT_COLUMNS)
    keep_aliases = [f"kept_{i}" for i in range(len(keep_cols))]
    digest = unhex(sha2(coalesce(column(group).cast("string"), lit("")), 256))
    size = coalesce(octet_length(column(text)), lit(0)).cast("long") + 1
    sizes_df = docs.select(*map(column, keep_cols), digest, size)
    indexed_df = with_row_ids(sizes_df.toDF(*keep_aliases, "digest", "size"))

    groups_df = checkpoint_df(
        indexed_df.groupBy("digest").agg(F.sum("size").alias("bytes"))
    )
    size_counts = (
        groups_df.groupBy("bytes").count().toArrow().sort_by([("bytes", "descending")])
    )
    histogram = list(zip(*size_counts.to_pydict().values(), strict=True))
    if shards:
        assignments = find_min_capacity_packing(histogram, shards)
    else:
        assignments = best_fit_decreasing(histogram, capacity)

    ranked_df = with_global_row_number(groups_df, "rank", desc("bytes"), "digest")
    group_shards_df = ranked_df.select(
        "digest", "rank", _shard_for_rank(col("rank"), assignments).alias("shard")
    )
    assigned_df = checkpoint_df(
        salted_join(indexed_df, group_shards_df, "_row").drop("digest")
    )
    ordered_df = with_global_row_number(
        assigned_df, "position", "shard", "rank", *keep_aliases, "_row"
    )
    shard_offsets = LookupTable.of(
        ordered_df.groupBy("shard").agg(F.min("position").alias("first"))
    )
    return (
        shard_offsets.attach_to(ordered_df, "position")
        .select(*keep_aliases, "size", "shard", col("position") - col("first"))
        .toDF(*keep_cols, *OUTPUT_COLUMNS)
    )


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new Parquet directory, partitioned by shard.

    Reading a shard's files in name order yields its rows in slot order. Large shards are written
    by multiple tasks.
    """
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _shard_for_rank(rank: Column, assignments: Sequence[BinAssignment]) -> Column:
    end_ranks = np.cumsum([assignment.items for assignment in assignments])
    shard_ids = np.array([assignment.number for assignment in assignments], np.int32)

    def lookup_shards(ranks: pa.Array) -> pa.Array:
        return pa.array(
            shard_ids[np.searchsorted(end_ranks, ranks.to_numpy(), side="right")]
        )

    return arrow_udf(lookup_shards, "int")(rank)
