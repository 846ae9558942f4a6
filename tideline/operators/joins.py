"""Skew-tolerant semi and anti joins against key sets of any size."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, lit, sequence, when

from tideline.functions.columns import all_of, column
from tideline.functions.rows import estimate_row_bytes, salt
from tideline.operators.schema import require_compatible_schema
from tideline.operators.skew import find_hot_groups, slice_count

BROADCAST_SETTING = "spark.tideline.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold for key sets, in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` and return whether its estimated size is within the broadcast threshold."""
    size_bytes = df.agg(F.sum(estimate_row_bytes(df.schema))).first()[0] or 0
    return size_bytes <= broadcast_limit(df.sparkSession)


def semi_join(
    df: DataFrame,
    keys_df: DataFrame,
    null_safe: Collection[str] = (),
    small: bool | None = None,
) -> DataFrame:
    """Return rows with a match in ``keys_df`` on all of its columns. Join key types must match.

    Only the ``null_safe`` columns use null-safe equality. ``keys_df`` is broadcast if it is within
    the threshold; pass ``small`` to skip the size check when the result is already known.
    """
    return _filter_by_keys(df, keys_df, "left_semi", null_safe, small)


def anti_join(
    df: DataFrame,
    keys_df: DataFrame,
    null_safe: Collection[str] = (),
    small: bool | None = None,
) -> DataFrame:
    """Return rows with no match in ``keys_df``, the complement of :func:`semi_join`."""
    return _filter_by_keys(df, keys_df, "left_anti", null_safe, small)


def find_missing_keys(
    keys_df: DataFrame, existing_df: DataFrame, null_safe: Collection[str] = ()
) -> DataFrame:
    """Return distinct keys missing from ``existing_df``. Use when neither side can be broadcast."""
    return _join(
        keys_df.distinct(), existing_df.distinct().hint("merge"), "left_anti", null_safe
    )


def _filter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    how: str,
    null_safe: Collection[str],
    small: bool | None,
) -> DataFrame:
    if fits_broadcast(keys_df) if small is None else small:
        return _join(df, broadcast(keys_df), how, null_safe)
    df, keys_df = salt_hot_keys(df, keys_df.distinct(), keys_df.columns)
    return _join(df, keys_df.hint("merge"), how, null_safe).drop("_salt")


def _join(
    df: DataFrame, keys_df: DataFrame, how: str, null_safe: Collection[str]
) -> DataFrame:
    require_compatible_schema(df.schema, keys_df.schema)
    key_aliases = {name: f"_key_{i}" for i, name in enumerate(keys_df.columns)}
    null_safe_names = {name.upper() for name in null_safe}
    condition = all_of(
        (
            column(name).eqNullSafe(column(alias))
            if name.upper() in null_safe_names
            else column(name) == column(alias)
        )
        for name, alias in key_aliases.items()
    )
    return df.join(keys_df.toDF(*key_aliases.values()), condition, how)


def salt_hot_keys(
    df: DataFrame, table: DataFrame, join_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys in ``df`` and replicate their rows in ``table`` for each salt value.

    If there are hot keys, both sides get a ``_salt`` column that must be part of the join key.
    """
    hot_groups = find_hot_groups(df, join_keys)
    if hot_groups is None:
        return df, table
    num_salts = slice_count(df)
    row_salt = when(hot_groups.contains_row, salt(df.schema, num_salts)).otherwise(0)
    all_salts = sequence(
        lit(0), when(hot_groups.contains_row, num_salts - 1).otherwise(0)
    )
    return df.withColumn("_salt", row_salt), table.withColumn(
        "_salt", explode(all_salts)
    )
