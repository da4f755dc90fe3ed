"""Parse raw lines into typed columns, in batch or streaming. Malformed lines never fail a job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    isnotnull,
    isnull,
    lit,
    nullif,
    sort_array,
    split,
    substring_index,
    timestamp_millis,
    when,
)
from pyspark.sql.types import (
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tidemill.functions.json import parse_entries, parse_object
from tidemill.functions.text import is_blank
from tidemill.functions.time import parse_iso_date, parse_iso_instant
from tidemill.schemas import RecordType

# Parsers for the types that JSON encodes as strings.
_TEXT_PARSERS = {TimestampType(): parse_iso_instant, DateType(): parse_iso_date}

# Epoch milliseconds: 14 digits reach the year 5138.
_EPOCH_MILLIS_PATTERN = "^[0-9]{1,14}"


def with_column_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate the expression only once per row.

    The optimizer inlines a projected expression into every filter that uses it. It cannot inline
    through a generator, so a single-element ``explode`` prevents repeated parsing.
    """
    return df.withColumn(name, expression).withColumn(name, explode(array(name)))


def _concat_sorted_names(names: Column) -> Column:
    """Return the non-null ``names`` sorted and comma-separated, or null if there are none."""
    return nullif(array_join(sort_array(names), ","), lit(""))


def parse_json_lines(lines: DataFrame, schema: RecordType | StructType) -> DataFrame:
    """Parse the JSON in column ``line`` and add one typed column per field of ``schema``.

    A missing or mistyped field becomes null without affecting the others. Two diagnostic columns
    are also added: ``is_object`` indicates whether the line is a single complete JSON object, and
    ``mistyped_fields`` lists the fields with a type mismatch.
    """
    fields = RecordType.of(schema).fields
    raw_schema = StructType(
        [
            StructField(f.name, StringType() if f.type in _TEXT_PARSERS else f.type)
            for f in fields
        ]
    )
    temp_cols = [f"_field_{position}" for position in range(len(fields))]
    parsed = (
        with_column_once(lines, "_object", parse_object(col("line"), raw_schema))
        .select("*", "_object.*")
        .toDF(*lines.columns, "_object", *temp_cols, "_mistyped")
    )

    typed_cols, parse_failures = [], []
    for field, temp_col in zip(fields, temp_cols):
        value = col(temp_col)
        if field.type in _TEXT_PARSERS:
            parsed = with_column_once(
                parsed, f"{temp_col}_read", _TEXT_PARSERS[field.type](value)
            )
            value = col(f"{temp_col}_read")
            parse_failures.append(when(isnotnull(temp_col) & isnull(value), field.name))
        typed_cols.append(value.alias(field.column))

    mistyped = array_remove(
        split(concat_ws(",", "_mistyped", *parse_failures), ","), ""
    )
    return parsed.select(
        *lines.columns,
        *typed_cols,
        isnotnull("_object").alias("is_object"),
        _concat_sorted_names(mistyped).alias("mistyped_fields"),
    )


def parse_json_objects(lines: DataFrame, schema: RecordType | StructType) -> DataFrame:
    """Parse lines into records, skipping any that are not JSON objects."""
    parsed = parse_json_lines(lines, schema).where("is_object")
    return parsed.drop("line", "is_object", "mistyped_fields")


def parse_json_file_records(
    lines: DataFrame, schema: RecordType | StructType
) -> DataFrame:
    """Parse lines of JSON files. Blank lines are skipped; malformed ones yield all-null fields."""
    parsed = parse_json_lines(lines.where(~is_blank(col("line"))), schema)
    return parsed.drop("line", "is_object", "mistyped_fields")


def parse_and_validate_json_lines(
    lines: DataFrame, schema: RecordType | StructType, required: Sequence[str]
) -> DataFrame:
    """Parse lines and validate each against ``schema`` and its ``required`` columns.

    ``status`` is the first match among ``blank``, ``malformed``, ``mistyped``,
    ``incomplete`` and ``ok``. ``bad_fields`` lists any JSON fields that failed validation.
    """
    required_fields = RecordType.of(schema).only(required).fields
    null_checks = (when(isnull(field.column), field.name) for field in required_fields)
    missing = _concat_sorted_names(array(*null_checks).cast("array<string>"))
    is_object = col("is_object")
    mistyped = col("mistyped_fields")
    status = (
        when(~is_object, when(is_blank(col("line")), "blank").otherwise("malformed"))
        .when(isnull("bad_fields"), "ok")
        .when(isnull(mistyped), "incomplete")
        .otherwise("mistyped")
    )
    bad_fields = when(is_object, coalesce(mistyped, missing))
    validated = with_column_once(
        parse_json_lines(lines, schema), "bad_fields", bad_fields
    )
    return with_column_once(validated, "status", status).drop(
        "is_object", "mistyped_fields"
    )


def parse_json_entries(lines: DataFrame) -> DataFrame:
    """Parse JSON objects without a schema into an ``entries`` array of ``(key, value)`` pairs.

    Values are variants. Lines that are not JSON objects are skipped.
    """
    parsed = with_column_once(lines, "entries", parse_entries(col("line")))
    return parsed.where(isnotnull("entries")).drop("line")


def parse_timed_lines(lines: DataFrame) -> DataFrame:
    """Add ``created``, ``color`` and ``status`` to lines like ``<epoch milliseconds>,<color>``.

    ``status`` is ``bad_time``, ``no_color`` or ``ok``; the other two columns are null unless it
    is ``ok``. Whitespace is not trimmed, and fields after the second are ignored.
    """
    line = col("line")
    status = (
        when(line.rlike(f"{_EPOCH_MILLIS_PATTERN},[^,]"), "ok")
        .when(line.rlike(rf"{_EPOCH_MILLIS_PATTERN}(,|\z)"), "no_color")
        .otherwise("bad_time")
    )
    created = timestamp_millis(substring_index(line, ",", 1).try_cast("bigint"))
    color = substring_index(substring_index(line, ",", 2), ",", -1)
    is_ok = col("status") == "ok"
    return with_column_once(lines, "status", status).withColumns(
        {"created": when(is_ok, created), "color": when(is_ok, color)}
    )


def parse_timed_events(lines: DataFrame) -> DataFrame:
    """Return only the valid rows from :func:`parse_timed_lines`."""
    return parse_timed_lines(lines).where(col("status") == "ok").drop("line", "status")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns of ``schema``, in order, and cast them to its types."""
    missing = [name for name in schema.names if name not in df.columns]
    if missing:
        raise ValueError(f"columns missing from the input: {', '.join(missing)}")
    return df.select(*(col(f.name).cast(f.dataType).alias(f.name) for f in schema))
