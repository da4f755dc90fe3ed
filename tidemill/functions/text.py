"""String and binary column expressions that return null instead of raising on invalid input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    collate,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    upper,
    when,
)

# In Java, \s matches ASCII whitespace and \z matches the end of input, after any trailing newline.
_INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*\z"
_BLANK_PATTERN = r"^\s*\z"


def parse_integer(text: Column) -> Column:
    """Parse ``text`` as a 32-bit integer, allowing a sign and surrounding whitespace."""
    return when(text.rlike(_INTEGER_PATTERN), text).try_cast("int")


def is_blank(text: Column) -> Column:
    return text.rlike(_BLANK_PATTERN)


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(data.cast("string"))


def words(text: Column) -> Column:
    """Tokenize ``text`` into runs of letters, combining marks and decimal digits."""
    return regexp_extract_all(text, lit(r"[\p{L}\p{M}\p{Nd}]+"), 0)


def upper_case(text: Column) -> Column:
    """Convert ``text`` to uppercase using full Unicode case mapping.

    The root collation makes the result independent of the executor locale. A Turkish locale,
    for example, would map ``i`` to a dotted capital I.
    """
    return upper(collate(text, "UNICODE")).cast("binary").cast("string")
