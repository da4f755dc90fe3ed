"""Column expressions for timestamps. Dates and periods use UTC unless a time zone is given."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    date_from_unix_date,
    from_utc_timestamp,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    timestamp_micros,
    to_utc_timestamp,
    unix_date,
    unix_micros,
    when,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_DATE_PATTERN = r"^\d{4}-\d\d-\d\d"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_COMMON_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN}T\d\d:\d\d:\d\d(?:\.\d+)?"

# ISO 8601 basic or extended format. Groups capture the date and time fields and the UTC offset.
_GENERAL_TIMESTAMP_PATTERN = (
    r"^(?=\d{8}T\d{4}(?!:)|\d{4}-\d\d-\d\dT\d\d:\d\d(?!\d))"
    rf"(\d{{4}})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?({_UTC_OFFSET_PATTERN})?\z"
)


def to_micros(length: timedelta) -> int:
    return length // timedelta(microseconds=1)


def format_duration(length: timedelta) -> str:
    """Format ``length`` as an interval string for ``window`` and ``withWatermark``."""
    return f"{to_micros(length)} microseconds"


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def period_number(instant: Column | str, length: timedelta) -> Column:
    """Return the number of whole periods of ``length`` between the epoch and ``instant``."""
    return floor_divide(unix_micros(instant), to_micros(length))


def period_start(period_index: Column, length: timedelta) -> Column:
    """Return the start timestamp of a period, given its index from :func:`period_number`."""
    return timestamp_micros(period_index.cast("bigint") * to_micros(length))


def floor_time(instant: Column | str, length: timedelta) -> Column:
    """Truncate ``instant`` to the start of its epoch-aligned period."""
    return period_start(period_number(instant, length), length)


def utc_date(instant: Column | str) -> Column:
    return date_from_unix_date(period_number(instant, DAY).cast("int"))


def local_date(instant: Column | str, time_zone: str) -> Column:
    """Return the calendar date of ``instant`` in ``time_zone``."""
    return utc_date(from_utc_timestamp(instant, time_zone))


def local_midnight(date: Column, time_zone: str) -> Column:
    """Return the timestamp at which ``date`` starts in ``time_zone``."""
    return to_utc_timestamp(period_start(unix_date(date), DAY), time_zone)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in milliseconds, rounded toward negative infinity."""
    return floor_divide(unix_micros(end) - unix_micros(start), 1000)


def parse_iso_date(text: Column) -> Column:
    return when(text.rlike(rf"{_DATE_PATTERN}\z"), text).try_cast("date")


def parse_iso_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null if invalid.

    A plain cast would accept year-only and date-only values, require seconds before an offset,
    and interpret timestamps without an offset in the session time zone.
    """

    def extract_group(group: int, default: str) -> Column:
        matched = regexp_extract(text, _GENERAL_TIMESTAMP_PATTERN, group)
        return coalesce(nullif(matched, lit("")), lit(default))

    prefix = regexp_replace(text, _GENERAL_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:")
    normalized = concat(
        prefix,
        extract_group(6, "00"),
        lit("."),
        extract_group(7, "0"),
        extract_group(8, "Z"),
    )
    timestamp_text = (
        when(text.rlike(rf"{_COMMON_TIMESTAMP_PATTERN}{_UTC_OFFSET_PATTERN}\z"), text)
        .when(text.rlike(rf"{_COMMON_TIMESTAMP_PATTERN}\z"), concat(text, lit("Z")))
        .when(text.rlike(_GENERAL_TIMESTAMP_PATTERN), normalized)
    )
    return timestamp_text.try_cast("timestamp")
