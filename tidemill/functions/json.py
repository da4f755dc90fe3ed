"""Column expressions for parsing and serializing individual JSON values."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    instr,
    is_variant_null,
    isnotnull,
    isnull,
    length,
    lit,
    map_entries,
    map_keys,
    schema_of_variant,
    size,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from tidemill.schemas import RecordType

# Spark populates this field when a record cannot be fully parsed.
_CORRUPT_RECORD_COLUMN = "_flaws"

# Last field of the envelope that wraps each line. Randomized so that input cannot spoof it.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "timeZone": "UTC",
}


def _parse_strict(text: Column, schema: StructType) -> Column:
    """Parse the leading object in ``text`` into a one-element array, empty on any parse error.

    Higher-order functions over the array can reference the object repeatedly without reparsing.
    """
    parse_schema = StructType(
        [*schema, StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    parsed = array(from_json(text, parse_schema, _STRICT_JSON_OPTIONS))
    return F.filter(parsed, lambda record: isnull(record[_CORRUPT_RECORD_COLUMN]))


def _parse_single_object(
    line: Column, value_type: DataType, transform: Callable[[Column], Column]
) -> Column:
    """Return ``transform(value)`` if the line is exactly one ``value_type`` object, else null.

    ``from_json`` stops after the first value, so it would silently drop the second of two
    concatenated records. Wrapping the line in an array inside an object exposes trailing content.
    """

    def unwrap(envelope: Column) -> Column:
        values = envelope["values"]
        value = get(values, 0)
        return when(
            envelope[_END_SENTINEL] & (size(values) == 1) & isnotnull(value),
            transform(value),
        )

    wrapped = concat(lit('{"values":['), line, lit(f'],"{_END_SENTINEL}":true}}'))
    schema = (
        StructType()
        .add("values", ArrayType(value_type))
        .add(_END_SENTINEL, BooleanType())
    )
    return when(
        line.contains("}"), get(F.transform(_parse_strict(wrapped, schema), unwrap), 0)
    )


def parse_object(line: Column, schema: StructType) -> Column:
    """Parse a JSON object into a struct with the fields of ``schema``; null for any other input.

    A field with a type mismatch becomes null without affecting the others. An extra trailing
    field holds the comma-separated names of the mismatched fields.

    Most lines are well typed and end at their only closing brace, so they take a fast path.
    The rest are parsed as variants to distinguish an invalid field from a malformed line.
    """
    fallback_types = [
        f.dataType if f.dataType == StringType() else VariantType() for f in schema
    ]
    # Field names may differ only by case, and Spark can only distinguish those by position.
    positional_names = [f"field_{position}" for position in range(len(schema))]

    def build_fallback_schema(names: list[str]) -> StructType:
        return StructType(list(map(StructField, names, fallback_types)))

    def cast_fields(record: Column) -> Column:
        positional_record = record.cast(build_fallback_schema(positional_names))
        values, mismatches = [], []
        for field, positional_name in zip(schema, positional_names):
            value = raw_value = positional_record[positional_name]
            if field.dataType != StringType():
                value = strict_cast(raw_value, field.dataType)
                mismatches.append(
                    when(is_non_null_variant(raw_value) & isnull(value), field.name)
                )
            values.append(value.alias(field.name))
        return struct(
            *values, concat_ws(",", *mismatches).alias(_CORRUPT_RECORD_COLUMN)
        )

    is_flat = instr(line, "}") == length(line)
    return coalesce(
        when(is_flat, get(_parse_strict(line, schema), 0)),
        _parse_single_object(line, build_fallback_schema(schema.names), cast_fields),
    )


def parse_entries(line: Column) -> Column:
    """Parse a JSON object into an array of ``(key, value)`` entries; null for any other input.

    Values are variants. For duplicate keys, only the last entry is kept.
    """

    def deduplicate_entries(fields: Column) -> Column:
        keys = map_keys(fields)
        entries = map_entries(fields)

        def is_last_occurrence(entry: Column, index: Column) -> Column:
            return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

        has_unique_keys = size(array_distinct(keys)) == size(keys)
        return when(has_unique_keys, entries).otherwise(
            F.filter(entries, is_last_occurrence)
        )

    return _parse_single_object(
        line, MapType(StringType(), VariantType()), deduplicate_entries
    )


def _type_pattern(data_type: DataType) -> str:
    """Return a regex for the ``schema_of_variant`` type names compatible with ``data_type``."""
    if isinstance(data_type, IntegralType):
        return "VOID|BIGINT"
    if isinstance(data_type, FractionalType):
        return r"VOID|BIGINT|DOUBLE|DECIMAL\(\d+,\d+\)"
    if isinstance(data_type, BooleanType):
        return "VOID|BOOLEAN"
    if isinstance(data_type, ArrayType):
        return f"VOID|ARRAY<({_type_pattern(data_type.elementType)})>"
    return "(?s).*"


def matches_type(value: Column, data_type: DataType) -> Column:
    """Check whether a variant is null or matches ``data_type``. Quoted numbers are not numeric."""
    return schema_of_variant(value).rlike(f"^({_type_pattern(data_type)})$")


def strict_cast(value: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``, returning null on a type mismatch or overflow."""
    return when(matches_type(value, data_type), value.try_cast(data_type))


def is_non_null_variant(value: Column) -> Column:
    """Check that a variant is neither SQL null nor JSON null."""
    return isnotnull(value) & ~is_variant_null(value)


def encode_record(record_type: RecordType) -> Column:
    """Serialize the record's columns as compact JSON keyed by field name, omitting nulls."""
    fields = struct(
        *(col(field.column).alias(field.name) for field in record_type.fields)
    )
    return to_json(fields, {"ignoreNullFields": "true"})
