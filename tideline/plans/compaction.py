"""Compact a table's change batches to limit their number and size, at a cost proportional to them.

No step changes the data visible to readers, so compaction can be interrupted at any point.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tideline.operators.latest import max_row_per_key
from tideline.sinks.layout import KEY_RANGE, ROWS_PER_RANGE, partition_by_key
from tideline.sinks.warehouse import BATCH, BATCH_LAYOUT, Warehouse

FAN_IN = 8
# A partition is rewritten once it has at least one change per this many base rows.
ROWS_PER_CHANGE = 5


def compact_changes(
    warehouse: Warehouse, table: str, keys: Sequence[str], batch_id: int
) -> None:
    """Run any compaction that is due after change batch ``batch_id``.

    Every 8th batch merges the last 8, every 64th the last 64, and so on, which keeps write
    amplification logarithmic. Partitions with enough changes are rewritten at the same time.
    """
    merge_span = 1
    while batch_id % (merge_span * FAN_IN) == 0:
        merge_span *= FAN_IN
    if merge_span == 1:
        return

    changes_table = warehouse.changes_table(table)
    layout = warehouse.layout(table)
    partition_expr = expr(layout.expression)
    base_counts = Counter(
        dict(warehouse.read_with_files(table).groupBy(layout.name).count().collect())
    )
    change_counts = Counter(
        dict(warehouse.read(changes_table).groupBy(partition_expr).count().collect())
    )
    to_rewrite = [
        name
        for name, count in change_counts.items()
        if count * ROWS_PER_CHANGE >= base_counts[name]
    ]
    if layout.name == KEY_RANGE and _is_skewed(base_counts + change_counts, to_rewrite):
        df = warehouse.read(table)
        warehouse.replace(table, df, partition_by_key(df, keys))
        return

    def write_batch(batch_df: DataFrame) -> None:
        warehouse.replace_folders(
            changes_table, batch_df, BATCH_LAYOUT, [str(batch_id)]
        )

    batches = [
        name
        for name in warehouse.folders(changes_table)
        if to_rewrite or int(name) > batch_id - merge_span
    ]
    latest_df = max_row_per_key(warehouse.read(changes_table, batches), keys, [BATCH])
    write_batch(latest_df.withColumn(BATCH, lit(batch_id)))
    warehouse.forget_folders(
        changes_table, [name for name in batches if int(name) < batch_id]
    )
    if to_rewrite:
        df = layout.cluster(warehouse.read(table, to_rewrite))
        warehouse.replace_folders(table, df, layout, to_rewrite)
        write_batch(
            warehouse.read(changes_table).filter(~partition_expr.isin(to_rewrite))
        )


def _is_skewed(row_counts: Counter, partitions: list[str]) -> bool:
    """Return whether a key range is so large that repartitioning the table costs little extra."""
    return any(
        row_counts[name] > max(2 * ROWS_PER_RANGE, row_counts.total() / 3)
        for name in partitions
    )
