"""Normalize extracted rows to a warehouse table's schema using projections only (no shuffles)."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType, TimestampNTZType, TimestampType

from tideline.errors import SchemaMismatchError
from tideline.functions.columns import column, columns, quote_identifier
from tideline.functions.times import to_utc_ntz, format_timestamp
from tideline.operators.schema import leaf_fields, new_fields, require_compatible_schema

# Warehouse names of the transport metadata columns added by the API.
METADATA_COLUMNS = frozenset({"ODATA_ETAG"})
# Hive cannot prune on names with a leading underscore, so colliding source fields get the prefix.
PARTITION_COLUMNS = frozenset({"CHANGE_MONTH", "KEY_RANGE"})


def warehouse_name(*path: str) -> str:
    """Map a field path to its column name: ``Payment.Payer.City`` becomes ``PAYMENT_PAYER_CITY``.

    A leading underscore is doubled, since single-underscore names are reserved for internal use.
    """
    name = "_".join(path).replace(".", "_").upper()
    return f"_{name}" if name.startswith("_") or name in PARTITION_COLUMNS else name


def flatten_structs(df: DataFrame) -> DataFrame:
    """Recursively flatten structs into columns named ``parent.child``. Arrays are left as is."""
    paths = [path for path, _ in leaf_fields(df.schema)]
    names = _require_unique_names([".".join(path) for path in paths])
    return df.select(*[".".join(map(quote_identifier, path)) for path in paths]).toDF(
        *names
    )


def drop_metadata(df: DataFrame) -> DataFrame:
    """Drop the transport metadata columns, if present."""
    data_columns = [
        name for name in df.columns if warehouse_name(name) not in METADATA_COLUMNS
    ]
    return df.select(*columns(data_columns))


def uppercase_columns(df: DataFrame) -> DataFrame:
    """Convert column names to uppercase. Raises on a name collision."""
    return df.toDF(*_require_unique_names([name.upper() for name in df.columns]))


def lowercase_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*_require_unique_names([name.lower() for name in df.columns]))


def normalize(df: DataFrame) -> DataFrame:
    """Flatten structs to dotted names, drop transport metadata and uppercase the column names."""
    return uppercase_columns(drop_metadata(flatten_structs(df)))


def with_warehouse_names(df: DataFrame) -> DataFrame:
    """Rename each column using :func:`warehouse_name`. Raises on a name collision."""
    return df.toDF(
        *_require_unique_names([warehouse_name(name) for name in df.columns])
    )


def align_to_target(df: DataFrame, target: StructType) -> DataFrame:
    """Select the target schema's columns in order, filling those missing from ``df`` with null.

    Raises if a column is missing from the target or has a different type there.
    """
    require_compatible_schema(target, df.schema)
    source_names = {name.upper() for name in df.columns}
    projection = [
        (
            quote_identifier(field.name)
            if field.name.upper() in source_names
            else lit(None).cast(field.dataType)
        )
        for field in target
    ]
    return df.select(*projection).toDF(*target.names)


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union the batches by column name, filling missing columns with null."""

    def union_pair(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        schema = StructType(
            [*left_df.schema.toNullable(), *new_fields(left_df.schema, right_df.schema)]
        )
        return align_to_target(left_df, schema).union(align_to_target(right_df, schema))

    return reduce(union_pair, batches)


def timestamps_to_strings(df: DataFrame) -> DataFrame:
    """Format timestamps as strings for uploads without timestamp support. Instants use UTC."""

    def convert_field(field):
        value = column(field.name)
        if isinstance(field.dataType, TimestampType):
            return format_timestamp(to_utc_ntz(value))
        return (
            format_timestamp(value)
            if isinstance(field.dataType, TimestampNTZType)
            else value
        )

    return df.select(*[convert_field(field).alias(field.name) for field in df.schema])


def _require_unique_names(names: list[str]) -> list[str]:
    duplicates = [
        name
        for name, count in Counter(name.upper() for name in names).items()
        if count > 1
    ]
    if duplicates:
        raise SchemaMismatchError(f"column names collide: {', '.join(duplicates)}")
    return names
