"""Tests for text, numeric and time column expressions."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit

from tests.support import at
from tidemill.functions import time
from tidemill.functions.json import encode_record
from tidemill.functions.numbers import finite
from tidemill.functions.text import decode_utf8, is_blank, parse_integer, upper_case
from tidemill.schemas import CAR_MESSAGE


@pytest.fixture
def check(spark):
    """Provide a function that asserts an expression maps each key of ``expected`` to its value."""

    def assert_expression(expression, input_type: str, expected: dict) -> None:
        input_df = spark.createDataFrame(
            list(enumerate(expected)), f"n int, x {input_type}"
        )
        results = dict(input_df.select("n", expression(col("x"))).collect())
        assert {value: results[n] for n, value in enumerate(expected)} == expected

    return assert_expression


def test_parse_integer_accepts_only_ascii_32_bit_integers(check):
    valid = {
        "7": 7,
        "+007": 7,
        " \t-3\r\n": -3,
        "-2147483648": -(2**31),
        "0" * 30 + "1": 1,
    }
    invalid = [
        "",
        "+",
        "1.0",
        "1e3",
        "1,000",
        "1 2",
        "2147483648",
        "٣",
        " 1",
        "\x001",
        None,
    ]
    check(parse_integer, "string", valid | dict.fromkeys(invalid))


def test_is_blank_matches_empty_or_whitespace_only_strings(check):
    check(is_blank, "string", {"": True, " \t\r": True, " a": False, "\na": False})


def test_upper_case_uses_full_unicode_case_mapping(check):
    check(
        upper_case,
        "string",
        {"straße": "STRASSE", "ﬁ i": "FI I", "😀1": "😀1", None: None},
    )


def test_invalid_utf8_decodes_to_replacement_character(check):
    # These samples intentionally include malformed UTF-8.
    samples = [
        b"",
        b"ok\n",
        b"\xff\xfe",
        b"caf\xc3",
        b"\xe2\x82x",
        b"\xc0\xaf",
        b"\xed\xa0\x80",
    ]
    check(
        decode_utf8, "binary", {data: data.decode(errors="replace") for data in samples}
    )


def test_non_finite_numbers_become_null(check):
    expected = {1.5: 1.5, float("nan"): None, float("-inf"): None, None: None}
    check(lambda _: finite("x"), "double", expected)


def test_iso_timestamps_without_offset_default_to_utc(check):
    valid = {
        "2024-03-04T10:00:00Z": at(hours=10),
        "2024-03-04T10:00:00": at(hours=10),
        "2024-03-04T10:00": at(hours=10),
        "2024-03-04T10:00+02:00": at(hours=8),
        "2024-03-04T10:00:00.25-0130": at(hours=11.5, seconds=0.25),
        "20240304T100000Z": at(hours=10),
        "20240304T1000+02": at(hours=8),
        "2024-03-04T10:00:00,5Z": at(hours=10, seconds=0.5),
    }
    invalid = [
        "2024",
        "2024-03-04",
        "04-03-2024T10:00",
        "2024-13-04T10:00:00Z",
        "now",
        "",
        None,
    ]
    check(time.parse_iso_instant, "string", valid | dict.fromkeys(invalid))


def test_pre_epoch_timestamps_round_down(check):
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 999999)
    expected_hours = {
        pre_epoch: datetime(1969, 12, 31, 23),
        at(hours=1): at(hours=1),
        None: None,
    }
    check(lambda x: time.floor_time(x, time.HOUR), "timestamp", expected_hours)
    check(
        time.utc_date,
        "timestamp",
        {pre_epoch: date(1969, 12, 31), at(hours=23): date(2024, 3, 4)},
    )


def test_millis_between_rounds_toward_negative_infinity(check):
    expected = {at(microseconds=1999): 1, at(microseconds=-1): -1, at(): 0}
    check(lambda x: time.millis_between(lit(at()), x), "timestamp", expected)


def test_local_midnight_handles_daylight_saving_time(check):
    expected = {
        date(2024, 3, 31): datetime(2024, 3, 30, 23),
        date(2024, 4, 1): datetime(2024, 3, 31, 22),
    }
    check(lambda x: time.local_midnight(x, "Europe/Amsterdam"), "date", expected)


def test_messages_are_compact_json_without_null_fields(spark):
    cars_df = spark.createDataFrame(
        [('é"\\\n/', 4, None), (None,) * 3], CAR_MESSAGE.table_schema
    )
    messages = [
        text for (text,) in cars_df.select(encode_record(CAR_MESSAGE)).collect()
    ]
    assert messages == [r'{"Name":"é\"\\\n/","Cylinders":4}', "{}"]
