"""Parse and query JSON with an unknown schema using Spark ``variant`` values."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    concat,
    create_map,
    flatten,
    from_json,
    get,
    left,
    lit,
    map_entries,
    regexp_count,
    regexp_replace,
    schema_of_variant,
    struct,
    substring_index,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NumericType,
    StringType,
    TimestampNTZType,
)

from tideline.functions.columns import let, quote_identifier
from tideline.functions.times import parse_timestamp

OBJECT_SCHEMA = "map<string,variant>"
NUMBER_PATTERN = r"\A-?\d+(\.\d+)?\z"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
    "maxStringLen": str(2**31 - 1),
}
# Randomized so that a payload cannot spoof the end-of-document sentinel.
END_SENTINEL = uuid.uuid4().hex
# Maximum supported nesting depth of the values between two occurrences of a duplicate key.
MAX_DEDUP_DEPTH = 64


def parse_array(json_col: Column, field_name: str | None = None) -> Column:
    """Parse the JSON array at the root or in top-level ``field_name``; return null if absent.

    Malformed JSON returns null, never a partial result. Each element is parsed as a separate
    variant, so Spark's 128 MiB limit applies per element rather than per document. For duplicate
    object keys, the last value is kept regardless of session configuration.
    """
    is_well_formed = _parse_array_strict(json_col, field_name, "string").isNotNull()
    fallback = _parse_array_strict(
        _drop_duplicate_keys(json_col), field_name, "variant"
    )
    return coalesce(
        _parse_array_strict(json_col, field_name, "variant"),
        when(is_well_formed, fallback),
    )


def _parse_array_strict(
    json_col: Column, field_name: str | None, element_type: str
) -> Column:
    """Parse a JSON array, returning null if the document is malformed or has trailing content.

    Spark stops after the first complete value, so a sentinel document is appended to verify that
    the entire input was consumed.
    """
    schema = f"array<{element_type}>"
    sentinel_doc = [END_SENTINEL]
    if field_name:
        schema = f"struct<{quote_identifier(field_name)}: {schema}>"
        sentinel_doc = {field_name: sentinel_doc}
    wrapped_json = concat(
        lit('{"both":['), json_col, lit(f",{json.dumps(sentinel_doc)}]}}")
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        arrays = parsed["both"][field_name] if field_name else parsed["both"]
        sentinel = get(get(arrays, 1), 0).try_cast("string")
        return when(parsed["broken"].isNull() & (sentinel == END_SENTINEL), arrays[0])

    return let(
        from_json(
            wrapped_json, f"both array<{schema}>, broken string", STRICT_JSON_OPTIONS
        ),
        unwrap_if_valid,
    )


def _drop_duplicate_keys(json_col: Column) -> Column:
    """Deduplicate the keys of each object in well-formed JSON, keeping the last occurrence."""
    string_re = r'"(?:[^"\\]++|\\.)*+"'
    nested_re = "(?!)"
    for _ in range(MAX_DEDUP_DEPTH):
        nested_re = rf'[\[{{](?:[^"\[\]{{}}]++|{string_re}|{nested_re})*+[\]}}]'
    value_and_comma_re = rf'\s*+:(?:[^",\[\]{{}}]++|{string_re}|{nested_re})*+,\s*+'
    duplicate_lookahead_re = rf"(?=(?:(?!\1){string_re}{value_and_comma_re})*+\1)"
    return regexp_replace(
        json_col,
        f"({string_re}){value_and_comma_re}{duplicate_lookahead_re}|({string_re})",
        "$2",
    )


def is_object(value: Column) -> Column:
    return value.try_cast("struct<>").isNotNull()


def get_json_type(value: Column) -> Column:
    """Return ``string``, ``number``, ``boolean``, ``array``, ``object`` or ``null``."""
    json_types = {
        "STRING": "string",
        "BOOLEAN": "boolean",
        "ARRAY": "array",
        "OBJECT": "object",
        "VOID": "null",
    }
    lookup = create_map(*[lit(name) for pair in json_types.items() for name in pair])
    type_name = substring_index(schema_of_variant(value), "<", 1)
    return coalesce(try_element_at(lookup, type_name), lit("number"))


def extract_value(
    record: Column, path: Sequence[str], type_name: str = "variant"
) -> Column:
    """Return the value at the case-sensitive ``path``, or null if missing or the cast fails."""
    if any('"' in name for name in path):
        # JSON paths cannot escape quotes, so fall back to map key lookups.
        for name in path:
            record = try_element_at(record.try_cast(OBJECT_SCHEMA), lit(name))
        return record.try_cast(type_name)
    return try_variant_get(
        record, "$" + "".join(f'["{name}"]' for name in path), type_name
    )


def extract_typed_value(
    record: Column, path: Sequence[str], data_type: DataType
) -> Column:
    """Return the value at ``path`` as ``data_type``, or null if missing or the cast fails.

    Scalars are cast via their string form, so ``"12.50"`` can be read as a number and ``7`` as a
    string ID. ``true`` is not coerced to 1, and objects and arrays are not coerced to strings.
    """
    value = extract_value(record, path)
    text = extract_value(record, path, "string")
    is_quoted = to_json(value).startswith('"')
    match data_type:
        case ArrayType() | MapType():
            return value.try_cast(data_type)
        case TimestampNTZType():
            return parse_timestamp(text)
        case NumericType():
            return when(
                text.rlike(NUMBER_PATTERN) | ~is_quoted, text.try_cast(data_type)
            )
        case StringType():
            return when(~left(text, lit(1)).isin("{", "[") | is_quoted, text)
    return text.try_cast(data_type)


def extract_leaf_fields(record: Column) -> Column:
    """Recursively flatten an object into an array of ``(path, value)`` structs.

    Arrays are treated as leaf values, and empty objects produce no entries.
    """
    return _flatten_objects(
        _members(record, array().cast("array<string>")), _flatten_recursively
    )


def _flatten_recursively(field: Column) -> Column:
    # The number of objects in a value's schema is an upper bound on its nesting depth.
    max_depth = regexp_count(schema_of_variant(field["value"]), lit("OBJECT<"))
    return aggregate(
        array_repeat(lit(0), max_depth - 1),
        _flatten_one_level(field),
        lambda fields, _: _flatten_objects(fields, _flatten_one_level),
    )


def _flatten_one_level(field: Column) -> Column:
    return _members(field["value"], field["path"])


def _flatten_objects(
    fields: Column, flatten_func: Callable[[Column], Column]
) -> Column:
    def flatten_field(field: Column) -> Column:
        return when(is_object(field["value"]), flatten_func(field)).otherwise(
            array(field)
        )

    return flatten(transform(fields, flatten_field))


def _members(value: Column, path: Column) -> Column:
    def build_field(entry: Column) -> Column:
        return struct(
            array_append(path, entry["key"]).alias("path"),
            entry["value"].alias("value"),
        )

    return transform(map_entries(value.try_cast(OBJECT_SCHEMA)), build_field)
