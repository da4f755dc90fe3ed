"""Tests for line parsing and schema inference. The malformed input is synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import StructType

from tests.support import multiset, physical_plan, rows
from tidemill.operators.inference import infer_schema, find_schema_issues
from tidemill.operators.parsing import (
    conform_to_schema,
    parse_json_file_records,
    parse_json_objects,
    parse_json_lines,
    parse_timed_lines,
    parse_and_validate_json_lines,
)
from tidemill.plans.schema_checks import (
    load_inferred_schema,
    json_schema_inference,
    stream_schema_drift,
)
from tidemill.schemas import BAND, CAR_MESSAGE, PLAYER, PURCHASE
from tidemill.sources.feeds import BAND_LINES, GUITAR_LINES, PLAYER_LINES


def make_lines_df(spark, *lines):
    return spark.createDataFrame([(line,) for line in lines], "line string")


_SCALARS = (
    st.none() | st.booleans() | st.integers(-(2**65), 2**65) | st.just(1.5) | st.text()
)
_VALUES = (
    _SCALARS | st.lists(_SCALARS, max_size=3) | st.fixed_dictionaries({"id": _SCALARS})
)
_NAME_ENTRIES = st.tuples(st.just("name"), st.text() | st.none())
_ENTRIES = _NAME_ENTRIES | st.tuples(
    st.sampled_from(["id", "ID", "guitars", "band", "other"]), _VALUES
)


@st.composite
def player_lines(draw) -> str:
    """Generate a JSON object that may have duplicate keys, be truncated, or have trailing data."""
    entries = (
        f'"{name}": {json.dumps(value)}' for name, value in draw(st.lists(_ENTRIES))
    )
    line = "{" + ",".join(entries) + "}"
    truncated = line[: draw(st.integers(0, len(line)))]
    return draw(
        st.sampled_from(
            [line] * 5 + [truncated, f" {line}\t", line * 2, f"{line},{line}"]
        )
    )


def read_player(line: str) -> tuple:
    def is_nullable_long(value) -> bool:
        return value is None or (type(value) is int and -(2**63) <= value < 2**63)

    try:
        record = json.loads(line)
    except ValueError:
        return (line, None, None, None, None, False)
    player_id = record.get("id")
    guitars = record.get("guitars")
    band_id = record.get("band")
    return (
        line,
        player_id if is_nullable_long(player_id) else None,
        record.get("name"),
        (
            tuple(guitars)
            if isinstance(guitars, list) and all(map(is_nullable_long, guitars))
            else None
        ),
        band_id if is_nullable_long(band_id) else None,
        True,
    )


@given(st.lists(player_lines(), min_size=40, max_size=40))
def test_parser_matches_stdlib_json(spark, lines):
    parsed_df = parse_json_lines(make_lines_df(spark, *lines), PLAYER).drop(
        "mistyped_fields"
    )
    assert rows(parsed_df) == multiset(*map(read_player, lines))


def test_parser_requires_exactly_one_complete_object_per_line(spark):
    lines = ["", "7", "null", '"a"', '[{"id":1}]', "}", "null }", '"" }', '[{"id":1}']
    lines += ["{'id':1}", '{"id":1}}', '{"id":NaN}', '{"id":01}']
    assert rows(
        parse_json_objects(make_lines_df(spark, *lines, "{}"), BAND)
    ) == multiset((None,) * 4)


def test_string_field_keeps_non_string_values_as_json(spark):
    lines_df = make_lines_df(
        spark, '{"name":7,"hometown":{"z":[1,true],"a":null},"id":"bad"}'
    )
    assert rows(parse_json_objects(lines_df, BAND)) == multiset(
        (None, "7", '{"z":[1,true],"a":null}', None)
    )


def test_duplicate_key_uses_last_value_even_if_mistyped(spark):
    lines_df = make_lines_df(spark, '{"id":1,"id":"x","year":"x","year":2}')
    assert rows(parse_json_objects(lines_df, BAND)) == multiset((None, None, None, 2))
    assert rows(find_schema_issues(lines_df, BAND)) == multiset(("id", "mistyped"))


def test_file_parser_skips_blank_lines_and_returns_nulls_for_malformed_lines(spark):
    cars_df = parse_json_file_records(
        make_lines_df(spark, "", " \t", '{"Name":"a', '{"Name":""}'), CAR_MESSAGE
    )
    assert rows(cars_df) == multiset((None, None, None), ("", None, None))


def test_parses_dates_with_plain_spark_schema(spark):
    schema = StructType.fromDDL("company string, date date, value double")
    stocks_df = make_lines_df(
        spark, '{"company":"x","date":"2024-02-29","value":3}', '{"date":"2024"}'
    )
    assert rows(parse_json_objects(stocks_df, schema)) == multiset(
        ("x", date(2024, 2, 29), 3.0), (None,) * 3
    )


def test_parser_rejects_injection_into_json_wrapper(spark):
    assert parse_json_objects(
        make_lines_df(spark, '{"id":"a","quantity":1}],"end":true}'), PURCHASE
    ).isEmpty()


def test_line_with_duplicate_nested_key_is_not_dropped(spark, feeds):
    feeds.deliver(BAND_LINES, 0, ['{"id":"x","meta":{"a":1,"a":2}}', {"id": 1}])
    for feed in (PLAYER_LINES, GUITAR_LINES):
        feeds.add(feed, [])
    field_types_df = json_schema_inference(spark, feeds.path).select(
        "field_name", "field_kind"
    )
    assert rows(field_types_df) == multiset(("id", "string"), ("meta", "struct"))
    issues_df = stream_schema_drift(spark, feeds.path).select("field_name", "issue")
    assert rows(issues_df) == multiset(("id", "mistyped"), ("meta", "unknown"))


def test_schema_inference_does_not_limit_field_count(spark, feeds):
    feeds.deliver(BAND_LINES, 0, ({f"field{n}": n} for n in range(10_001)))
    for feed in (PLAYER_LINES, GUITAR_LINES):
        feeds.add(feed, [])
    assert json_schema_inference(spark, feeds.path).count() == 10_001


def test_validation_returns_first_matching_status(spark):
    expected = {
        " ": ("blank", None),
        '{"id":': ("malformed", None),
        '{"time":"soon","quantity":"3"}': ("mistyped", "quantity,time"),
        '{"id":null}': ("incomplete", "id,item"),
        '{"id":"","item":"","extra":1}': ("ok", None),
    }
    validated_df = parse_and_validate_json_lines(
        make_lines_df(spark, *expected), PURCHASE, ["item", "purchase_id"]
    )
    assert {
        row.line: (row.status, row.bad_fields) for row in validated_df.collect()
    } == expected


def test_filters_do_not_duplicate_parsing_in_physical_plan(spark):
    parsed_df = parse_json_objects(make_lines_df(spark, "{}"), PURCHASE)
    filtered_df = parsed_df.dropna().where("quantity > 1 and item != 'a'")
    for expr in ("from_json(", "RLIKE("):
        assert physical_plan(filtered_df).count(expr) == physical_plan(parsed_df).count(
            expr
        )


def test_timed_lines_are_split_on_commas_without_trimming(spark):
    event_time = datetime(1970, 1, 1, 0, 0, 7)
    expected = {
        "7000, Red ,more": (event_time, " Red ", "ok"),
        '007000,"a,b"': (event_time, '"a', "ok"),
        **dict.fromkeys(["7000", "7000,", "7000,,red"], (None, None, "no_color")),
        **dict.fromkeys(
            ["", ",a", "+7,a", "7 ,a", "1" * 15 + ",a"], (None, None, "bad_time")
        ),
    }
    parsed = parse_timed_lines(make_lines_df(spark, *expected)).collect()
    assert {
        row.line: (row.created, row.color, row.status) for row in parsed
    } == expected


def test_conform_reorders_and_casts_columns_and_reports_missing_ones(spark):
    df = spark.createDataFrame([(1, "2", "x")], "b int, a string, c string")
    assert rows(
        conform_to_schema(df, StructType.fromDDL("a bigint, b double"))
    ) == multiset((2, 1.0))
    with pytest.raises(ValueError, match="missing from the input: d"):
        conform_to_schema(df, StructType.fromDDL("a int, d int"))


def test_inferred_schema_parses_its_source_lines(spark):
    lines_df = make_lines_df(
        spark,
        '{"n":1,"price":2,"code":5,"tags":["a"],"neck":{"frets":21},"none":null}',
        '{"n":2,"price":2.5,"code":"G","tags":[],"neck":{"wood":"ash"},"old":true}',
        '{"cut":',
    )
    schema = infer_schema(lines_df)
    assert schema.simpleString() == (
        "struct<code:string,n:bigint,neck:struct<frets:bigint,wood:string>,none:string,"
        "old:boolean,price:double,tags:array<string>>"
    )
    parsed_df = parse_json_objects(lines_df, schema).select(
        "code", "neck.frets", "price"
    )
    assert rows(parsed_df) == multiset(("5", 21, 2.0), ("G", None, 2.5))


def test_inference_job_saves_each_schema(spark, feeds, resumable):
    for feed in (BAND_LINES, PLAYER_LINES, GUITAR_LINES):
        feeds.deliver(feed, 0, [{feed.name: 1}])
    json_schema_inference(spark, feeds.path, resumable)
    saved_schema = load_inferred_schema(spark, resumable.work_dir, "player_lines")
    assert saved_schema.simpleString() == "struct<player_lines:bigint>"
