"""Apply vectorized functions to a DataFrame's text column in size-bounded Arrow batches."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tideline.functions.columns import column

SLICE_BYTES = 1 << 20


def read_table(
    spark: SparkSession, directory: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{directory.rstrip('/')}/{name}.parquet")


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(column(name).cast("string"), lit("")))


def passthrough_columns(
    keep_cols: Sequence[str], result_cols: Iterable[str]
) -> list[str]:
    """Return ``keep_cols``, excluding names that collide with ``result_cols`` (ignoring case)."""
    reserved = {name.lower() for name in result_cols}
    return [name for name in keep_cols if name.lower() not in reserved]


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``slice_bytes`` of text plus one row.

    The text must be the last column.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.columns[-1]).to_numpy().astype(np.int64) + 1
        starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // slice_bytes, prepend=-1)
        )
        for start, length in zip(
            starts, np.diff(starts, append=len(batch)), strict=True
        ):
            yield batch.slice(start, length)


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused, so their peak usage would add up."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    text_col: str,
    keep_cols: Sequence[str],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return one row per document with ``keep_cols`` and the ``schema`` columns from ``func``.

    ``func`` receives an array of complete, non-null texts and returns one sequence per column.
    """
    result_schema = StructType.fromDDL(schema)
    arrow_types = to_arrow_schema(result_schema).types
    passthrough = passthrough_columns(keep_cols, result_schema.names)
    input_df = docs.select(*map(column, passthrough), sanitize_text(text_col))
    input_df = input_df.toDF(*[f"_{i}" for i in range(len(passthrough) + 1)])
    output_schema = StructType([*input_df.schema.fields[:-1], *result_schema.fields])

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, slice_bytes):
            results = map(pa.array, func(batch.columns[-1]), arrow_types)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *results], output_schema.names
            )
        release_memory()

    return input_df.mapInArrow(process_batches, output_schema).toDF(
        *passthrough, *result_schema.names
    )
