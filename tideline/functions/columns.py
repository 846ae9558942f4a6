"""Helpers for referencing columns by literal name, since flattened names may contain dots."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from functools import lru_cache, reduce, wraps

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, struct, transform

EXPRESSION_CACHE_SIZE = 1_024


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(item: str | Column) -> Column:
    """Return ``item`` as a Column, treating dots as part of the name, not struct field access."""
    return col(quote_identifier(item)) if isinstance(item, str) else item


def columns(names: Iterable[str]) -> list[str]:
    """Quote column names for use in ``select``, ``groupBy`` and similar methods."""
    return [quote_identifier(name) for name in names]


def other_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the columns of ``df`` not in ``names`` (case-insensitive), in schema order."""
    excluded = {name.upper() for name in names}
    return [name for name in df.columns if name.upper() not in excluded]


def shared_columns(left: DataFrame, right: DataFrame) -> list[str]:
    """Return the columns of ``left`` also in ``right`` (case-insensitive), in schema order."""
    return other_columns(left, other_columns(left, right.columns))


def as_struct(cols: Iterable[str | Column]) -> Column:
    """Pack the columns into a struct, which compares field by field with nulls first."""
    return struct(*[column(item).alias(f"_{index}") for index, item in enumerate(cols)])


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once regardless of optimizer rewrites."""
    return transform(array(value), lambda x: func(x))[0]


def cached_expression(builder: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder per SparkContext. Its arguments must be hashable.

    Building each expression node requires JVM calls, which a stream would repeat every micro-batch.
    """

    @lru_cache(EXPRESSION_CACHE_SIZE)
    def build_cached(sc: SparkContext, *args: object) -> Column:
        return builder(*args)

    return wraps(builder)(lambda *args: build_cached(SparkContext.getOrCreate(), *args))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_not_null(names: Iterable[str]) -> Column:
    """Return true where all the named columns are non-null. The result is never null."""
    return all_of(column(name).isNotNull() for name in names)


def is_newer(version: Column, other: Column) -> Column:
    """Return a null-safe ``version > other``, with nulls ordered first and equal to each other."""
    return as_struct([version]) > as_struct([other])
