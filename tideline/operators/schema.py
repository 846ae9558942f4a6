"""Pre-write schema validation. Names are case-insensitive; columns are never dropped or retyped."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql.types import DataType, StructField, StructType

from tideline.errors import SchemaMismatchError

FieldPath = tuple[str, ...]


def new_fields(target: StructType, incoming: StructType) -> list[StructField]:
    """Return the incoming fields missing from the target. Raises on a type mismatch."""
    target_types = {
        field.name.upper(): field.dataType.simpleString() for field in target
    }
    conflicts = [
        f"{field.name} is {field.dataType.simpleString()}, but stored as {target_types[field.name.upper()]}"
        for field in incoming
        if field.name.upper() in target_types
        and target_types[field.name.upper()].lower()
        != field.dataType.simpleString().lower()
    ]
    if conflicts:
        raise SchemaMismatchError("type conflict: " + "; ".join(conflicts))
    return [
        StructField(field.name, field.dataType)
        for field in incoming.toNullable()
        if field.name.upper() not in target_types
    ]


def require_compatible_schema(target: StructType, incoming: StructType) -> None:
    """Raise if any incoming field is missing from the target or has a different type."""
    unknown_columns = [field.name for field in new_fields(target, incoming)]
    if unknown_columns:
        raise SchemaMismatchError(
            f"the target lacks the columns {', '.join(unknown_columns)}"
        )


def require_columns(
    schema: StructType, required_columns: Iterable[str], table: str
) -> None:
    """Raise if ``schema`` is missing any required column. ``table`` is used in the error message."""
    existing_columns = {name.upper() for name in schema.names}
    missing_columns = [
        name for name in required_columns if name.upper() not in existing_columns
    ]
    if missing_columns:
        raise SchemaMismatchError(
            f"{table} lacks the columns {', '.join(missing_columns)}"
        )


def leaf_fields(
    schema: StructType, prefix: FieldPath = ()
) -> Iterator[tuple[FieldPath, DataType]]:
    """Recursively yield the path and type of every non-struct field, in schema order."""
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from leaf_fields(field.dataType, (*prefix, field.name))
        else:
            yield (*prefix, field.name), field.dataType
