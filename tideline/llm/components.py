"""Connected components for in-memory arrays and distributed edge lists."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from tideline.llm.spread import LookupTable, limit_partitions
from tideline.session import checkpoint_df


def merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge new edges into ``roots`` and return the smallest node in each node's component."""
    while True:
        left, right = roots[left], roots[right]
        needs_merge = left != right
        if not needs_merge.any():
            return roots
        left = left[needs_merge]
        right = right[needs_merge]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def find_connected_components(edges: DataFrame) -> LookupTable:
    """Return ``(node, root)`` for each non-root node in the ``(high, low)`` edge list.

    Each iteration attaches nodes to their smallest neighbor and contracts the resulting trees,
    until no edges remain. Two iterations at least halve the number of connected nodes. To limit
    skew, high-degree nodes are pre-aggregated before each shuffle and salted in each join.
    """
    edges = checkpoint_df(edges.distinct())
    levels = []
    while num_edges := edges.count():
        edges = limit_partitions(edges, num_edges)
        parents = edges.groupBy(col("high").alias("node")).agg(
            F.min("low").alias("root")
        )
        roots = _compress_paths(LookupTable.of(limit_partitions(parents, num_edges)))
        levels.append(roots)
        relabeled_edges = relabel(
            relabel(edges, "high", roots, "low"), "low", roots, "high"
        )
        remaining_edges = relabeled_edges.filter(col("high") != col("low")).select(
            greatest("high", "low").alias("high"), least("high", "low").alias("low")
        )
        edges = checkpoint_df(limit_partitions(remaining_edges.distinct(), num_edges))

    components = (
        levels.pop() if levels else LookupTable(edges.toDF("node", "root"), 0, 0)
    )
    for level in reversed(levels):
        merged = relabel(level.rows, "root", components, "node").unionByName(
            components.rows
        )
        components = LookupTable.of(
            limit_partitions(merged, level.count + components.count)
        )
    return components


def relabel(
    df: DataFrame, node_col: str, roots: LookupTable, salt_by: str
) -> DataFrame:
    """Replace each node in ``node_col`` with its root, leaving unmatched nodes unchanged."""
    joined = roots.renamed(node_col, "_root").attach_to(df, salt_by)
    return joined.withColumn(node_col, coalesce("_root", node_col)).select(*df.columns)


def _compress_paths(forest: LookupTable) -> LookupTable:
    """Resolve every node to its root by pointer jumping, halving the tree depth with each join."""
    while True:
        joined = forest.renamed("root", "above").attach_to(forest.rows, "node")
        ancestors = checkpoint_df(limit_partitions(joined, forest.count))
        if not ancestors.filter(col("above").isNotNull()).count():
            return forest
        compressed = ancestors.select("node", coalesce("above", "root").alias("root"))
        forest = replace(forest, rows=compressed)
