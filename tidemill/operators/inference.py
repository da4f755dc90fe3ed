"""Infer the schema of JSON lines and detect mismatches with an expected schema."""

from __future__ import annotations

import re
from collections.abc import Container
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    every,
    inline,
    lit,
    schema_of_variant,
    schema_of_variant_agg,
    some,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tidemill.functions.json import matches_type
from tidemill.operators.parsing import parse_json_entries
from tidemill.schemas import Field, RecordType
from tidemill.session import JSON_SETTINGS, scoped_settings
from tidemill.storage import materialize

# Map variant type names to column types. Field names are matched only so they are left unchanged.
_TYPE_TOKEN_PATTERN = re.compile(
    r"`(?:[^`]|``)*`|\w+:|DECIMAL\(\d+,\d+\)|OBJECT|VARIANT|VOID"
)
_VARIANT_TO_COLUMN_TYPE = {
    "DECIMAL": "DOUBLE",
    "OBJECT": "STRUCT",
    "VARIANT": "STRING",
    "VOID": "STRING",
}


def _json_type(variant_type: Column) -> Column:
    """Return the base type of a JSON value given its variant type, or null for a JSON null."""
    # Integers beyond 64 bits become decimals of at least 19 digits.
    is_integer = variant_type.rlike(r"^(BIGINT|DECIMAL\((19|[23]\d),0\))")
    return (
        when(is_integer, "bigint")
        .when(variant_type.rlike("^(DECIMAL|DOUBLE)"), "double")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.startswith("OBJECT"), "struct")
        .when(variant_type != "VOID", "string")
    )


def profile_fields(lines: DataFrame) -> DataFrame:
    """Return a materialized profile with one row per top-level JSON field in ``lines``.

    ``field_kind`` is the common base type of the field's values: mixed numeric types widen to
    ``double``, and any other mix falls back to ``string``. ``filled_lines`` counts non-null
    values. ``value_type`` also includes the nested types of arrays and objects, and is
    ``string`` for integers beyond 64 bits.
    """
    entries = parse_json_entries(lines.select("line")).select(inline("entries"))
    # Keep one example per distinct type, so the remaining steps run per type, not per value.
    type_counts = entries.groupBy(
        col("key").alias("field_name"), schema_of_variant("value").alias("type")
    ).agg(count("*").alias("lines"), any_value("value").alias("example"))

    json_type = _json_type(col("type"))
    common_type = (
        when(F.min(json_type) == F.max(json_type), F.min(json_type))
        .when(every(json_type.isin("bigint", "double")), "double")
        .otherwise("string")
    )
    value_type = (
        when(common_type.isin("array", "struct"), schema_of_variant_agg("example"))
        .when(
            (common_type == "bigint") & some(col("type").startswith("DECIMAL")),
            "string",
        )
        .otherwise(common_type)
    )
    profile = type_counts.groupBy("field_name").agg(
        common_type.alias("field_kind"),
        F.sum(when(json_type.isNotNull(), col("lines")).otherwise(0)).alias(
            "filled_lines"
        ),
        value_type.alias("value_type"),
    )
    with scoped_settings(lines.sparkSession, JSON_SETTINGS):
        return materialize(profile, "fields")


def schema_from_profile(profile: DataFrame) -> StructType:
    """Convert the output of :func:`profile_fields` to a schema for parsing a stream."""
    fields = sorted(profile.select("field_name", "value_type").collect())
    return StructType(
        [StructField(name, _to_column_type(type_name)) for name, type_name in fields]
    )


def infer_schema(lines: DataFrame) -> StructType:
    """Infer the schema of static JSON ``lines`` with a full scan."""
    return schema_from_profile(profile_fields(lines))


def to_storable_record_type(
    schema: StructType, prefix: str, keys: Container[str]
) -> RecordType:
    """Convert an inferred schema to a Parquet-compatible record type.

    Columns are named ``<prefix>_<position>_<name>``. A field is kept as raw JSON text if Parquet
    does not support its type, or if it is a non-integer field in ``keys``, since keys are
    compared verbatim.
    """

    def build_field(position: int, name: str, data_type: DataType) -> Field:
        keep_type = data_type == LongType() if name in keys else _is_storable(data_type)
        column = f"{prefix}_{position}_{re.sub('[^0-9A-Za-z]', '_', name)}"
        return Field(name, column, data_type if keep_type else StringType())

    return RecordType(
        *(build_field(i, field.name, field.dataType) for i, field in enumerate(schema))
    )


def _is_storable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        has_unique_names = (
            0 < len({name.lower() for name in data_type.names}) == len(data_type)
        )
        return has_unique_names and all(
            _is_storable(field.dataType) for field in data_type
        )
    return not isinstance(data_type, ArrayType) or _is_storable(data_type.elementType)


@lru_cache
def _to_column_type(variant_type: str) -> DataType:
    def translate_token(token: re.Match) -> str:
        return _VARIANT_TO_COLUMN_TYPE.get(token[0].partition("(")[0], token[0])

    return DataType.fromDDL(_TYPE_TOKEN_PATTERN.sub(translate_token, variant_type))


def find_schema_issues(lines: DataFrame, schema: RecordType | StructType) -> DataFrame:
    """Return one row per JSON object field that ``schema`` would ignore or parse as null.

    ``issue`` is ``unknown`` or ``mistyped``, and ``field_name`` identifies the field.
    """
    name, value = col("key"), col("value")
    issue = lit("unknown")
    for field in RecordType.of(schema).fields:
        type_issue = when(~matches_type(value, field.type), "mistyped")
        issue = when(name == field.name, type_issue).otherwise(issue)
    passthrough_cols = [column for column in lines.columns if column != "line"]
    return (
        parse_json_entries(lines)
        .select(*passthrough_cols, inline("entries"))
        .select(*passthrough_cols, name.alias("field_name"), issue.alias("issue"))
        .where(col("issue").isNotNull())
    )
