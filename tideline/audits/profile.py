"""Column profiling for comparing a source with its replica."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    length,
    lit,
    posexplode,
    to_json,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    FractionalType,
    StringType,
    StructField,
    TimestampType,
)

from tideline.functions.columns import column
from tideline.functions.rows import LOSSLESS_JSON_OPTIONS, NESTED_TYPES
from tideline.session import create_small_df


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts and max string length per column in one scan.

    The input is unpivoted to one narrow row per cell, so cost scales with rows times columns.
    """
    col_index = col("place")
    value = col("value")
    cell_count = col("cells")
    unpivoted_df = df.select(
        posexplode(array(*map(_to_canonical_string, df.schema))), lit(1)
    )
    zero_counts = [{"place": index, "cells": 0} for index in range(len(df.columns))]
    is_string = lit([isinstance(field.dataType, StringType) for field in df.schema])
    return (
        create_small_df(
            df.sparkSession, zero_counts, "place int, value string, cells bigint"
        )
        .union(unpivoted_df)
        .groupBy(col_index, value)
        .agg(F.sum(cell_count).alias("cells"))
        .groupBy(
            lit([name.lower() for name in df.columns])[col_index].alias("column_name")
        )
        .agg(
            F.sum(cell_count).alias("row_count"),
            F.sum(when(value.isNull(), cell_count)).alias("null_count"),
            count(value).alias("distinct_count"),
            F.max(when(is_string[col_index], length(value))).alias("max_length"),
        )
    )


def _to_canonical_string(field: StructField) -> Column:
    """Convert a column to strings that are equal if and only if the original values are equal."""
    value = column(field.name)
    match field.dataType:
        case BinaryType():
            value = F.hex(value)
        case TimestampType():
            value = unix_micros(value)
        case FractionalType():
            value = when(value == 0, F.abs(value)).otherwise(value)
        case data_type if isinstance(data_type, NESTED_TYPES):
            value = to_json(value, LOSSLESS_JSON_OPTIONS)
    return value.cast("string")
