"""Schema-driven expressions for row size estimation, fingerprinting and salting."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    to_json,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tideline.functions.columns import column, columns

NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)
BYTES_PER_FIELD = 16
# The default JSON formats truncate timestamps to milliseconds.
LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def estimate_row_bytes(fields: Iterable[StructField]) -> Column:
    """Estimate a row's uncompressed size in bytes, erring on the high side."""
    total = lit(0).cast("long")
    for field in fields:
        total += BYTES_PER_FIELD
        if isinstance(field.dataType, (StringType, BinaryType, *NESTED_TYPES)):
            total += coalesce(octet_length(_serialize_if_nested(field)), lit(0))
    return total


def fingerprint(fields: Iterable[StructField]) -> tuple[Column, Column]:
    """Return two independent 64-bit hashes of a row.

    Spark's hash functions skip nulls, so each value is hashed with a null flag and nested values
    are serialized to JSON. This distinguishes nulls, empty values and values in different positions.
    """
    inputs = [
        expr
        for field in fields
        for expr in (column(field.name).isNull(), _serialize_if_nested(field))
    ]
    return xxhash64(lit(1), *inputs), xxhash64(lit(2), *inputs)


def salt(fields: Iterable[StructField], num_buckets: int) -> Column:
    """Return a salt in ``[0, num_buckets)`` that distributes a key's rows, including duplicates.

    The salt is a hash of the row and its input partition ID. Unlike a random salt, it does not
    depend on the order in which a retried task reads its rows.
    """
    hashable_cols = columns(
        field.name for field in fields if is_comparable(field.dataType)
    )
    return pmod(F.hash(spark_partition_id(), *hashable_cols), lit(num_buckets))


def is_comparable(data_type: DataType) -> bool:
    """Return whether Spark can sort and hash values of this type."""
    if isinstance(data_type, StructType):
        return all(is_comparable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return is_comparable(data_type.elementType)
    return not isinstance(data_type, MapType | VariantType)


def _serialize_if_nested(field: StructField) -> Column:
    value = column(field.name)
    return (
        to_json(value, LOSSLESS_JSON_OPTIONS)
        if isinstance(field.dataType, NESTED_TYPES)
        else value
    )
