"""Table partition layouts that let a load read and rewrite only a subset of partitions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, percentile_approx
from pyspark.sql.types import IntegralType, StructType

from tideline.functions.columns import column, columns, quote_identifier
from tideline.functions.rows import salt

KEY_RANGE = "KEY_RANGE"
ROWS_PER_RANGE = 10_000_000
MAX_KEY_PARTITIONS = 512
PARTITION_SPLITS = 32


@dataclass(frozen=True)
class PartitionLayout:
    """A partition column ``name``, derived from the ``sources`` columns by a SQL ``expression``.

    The expression returns a non-null string that is safe to use as a directory name.
    """

    name: str
    sources: list[str]
    expression: str

    @staticmethod
    def of(schema: StructType) -> PartitionLayout | None:
        """Return the layout that :meth:`label` stored in the schema's metadata, if any."""
        layouts = [
            field.metadata["layout"] for field in schema if "layout" in field.metadata
        ]
        return PartitionLayout(**layouts[0]) if layouts else None

    def label(self, df: DataFrame) -> DataFrame:
        """Add the partition column, with this layout as its metadata."""
        partition_column = expr(self.expression).alias(
            self.name, metadata={"layout": asdict(self)}
        )
        return df.select("*", partition_column)

    def cluster(
        self, df: DataFrame, num_splits: int | Column = PARTITION_SPLITS
    ) -> DataFrame:
        """Cluster rows by partition, salting each into ``num_splits`` buckets to avoid task skew.

        Adaptive query execution then splits large shuffle partitions and coalesces small ones.
        """
        salted_df = self.label(df).withColumn("_share", salt(df.schema, num_splits))
        return salted_df.hint("rebalance", self.name, "_share").drop(
            self.name, "_share"
        )


def partition_by_month(
    source_column: str, name: str = "CHANGE_MONTH"
) -> PartitionLayout:
    """Partition by the month of a date or timestamp column, with nulls in ``undated``."""
    return PartitionLayout(
        name,
        [source_column],
        f"coalesce(substring_index({_date_string_sql(source_column)}, '-', 2), 'undated')",
    )


def partition_by_day(source_column: str, name: str = "CHANGE_DATE") -> PartitionLayout:
    """Partition by the day of a date or timestamp column, with nulls in ``undated``."""
    return PartitionLayout(
        name, [source_column], f"coalesce({_date_string_sql(source_column)}, 'undated')"
    )


def partition_by_value(source_column: str, name: str) -> PartitionLayout:
    """Partition by the values of a low-cardinality column."""
    sanitized_sql = f"regexp_replace(cast({quote_identifier(source_column)} AS string), '[^0-9A-Za-z_.-]', '_')"
    return PartitionLayout(name, [source_column], f"coalesce({sanitized_sql}, 'none')")


def partition_by_key(
    df: DataFrame, keys: Sequence[str], rows_per_range: int = ROWS_PER_RANGE
) -> PartitionLayout:
    """Partition ``df`` evenly, by range for a single integer key and by hash otherwise.

    Serial IDs increase over time and updates mostly affect recent rows, so most ranges change rarely.
    """
    num_partitions = min(math.ceil(df.count() / rows_per_range), MAX_KEY_PARTITIONS)
    first_key_type = df.select(column(keys[0])).schema[0].dataType
    if num_partitions <= 1:
        index_sql = "0"
    elif len(keys) == 1 and isinstance(first_key_type, IntegralType):
        percentiles = [i / num_partitions for i in range(1, num_partitions)]
        boundaries = (
            df.agg(percentile_approx(column(keys[0]), percentiles)).first()[0] or []
        )
        index_sql = _range_index_sql(quote_identifier(keys[0]), sorted(set(boundaries)))
    else:
        index_sql = f"pmod(xxhash64({', '.join(columns(keys))}), {num_partitions})"
    return PartitionLayout(KEY_RANGE, list(keys), f"cast({index_sql} AS string)")


def _range_index_sql(key: str, boundaries: list[int], offset: int = 0) -> str:
    """Build a SQL binary search that counts the boundaries below ``key``. Nulls sort first."""
    if not boundaries:
        return str(offset)
    middle = len(boundaries) // 2
    upper_half_sql = _range_index_sql(
        key, boundaries[middle + 1 :], offset + middle + 1
    )
    return f"if({key} > {boundaries[middle]}, {upper_half_sql}, {_range_index_sql(key, boundaries[:middle], offset)})"


def _date_string_sql(source_column: str) -> str:
    return f"cast(cast({quote_identifier(source_column)} AS date) AS string)"
