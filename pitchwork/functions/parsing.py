"""Parse scraped text into typed values. Malformed input returns null instead of raising.

Results are independent of the session time zone and ANSI mode. Each parser tries the most common
format first, so most cells skip the cleaning step.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    get,
    lit,
    nanvl,
    regexp_replace,
    replace,
    split,
    trim,
    unix_micros,
    when,
)

from pitchwork.functions.text import regexp_extract_or_null

_PLAIN_DECIMAL = r"\A[0-9]{1,15}+(?:\.[0-9]++)?+\z"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_YEAR = r"(?!0000)[0-9]{4}"
_ISO_DAY = rf"{_YEAR}-[0-9]{{2}}-[0-9]{{2}}"
_DAY_FIRST = rf"([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR})"
_ISO_MINUTE = rf"{_ISO_DAY}[T ]\d\d:\d\d"
_ISO_SECOND = rf"{_ISO_MINUTE}:\d\d(?:\.\d+)?"
_ISO_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_SCORE_SEPARATOR = "[-–]"
_MICROS_PER_DAY = 86_400_000_000


def finite_or_null(value: Column) -> Column:
    """Cast `value` to double, returning null for NaN or infinity. May evaluate `value` twice."""
    number = value.cast("double")
    return when(F.abs(number) < math.inf, number)


def to_decimal(text: Column) -> Column:
    """Trim and parse a finite decimal literal. A plain cast would also accept '1d' or 'nan'."""
    # Modulo infinity preserves finite values and yields NaN otherwise, parsing `text` only once.
    return nanvl(_trim_and_match(text, _DECIMAL).cast("double") % math.inf, lit(None))


def to_number(text: Column) -> Column:
    """Parse a number like `to_decimal`, but allow thousands separators."""
    fast_path = when(text.rlike(_PLAIN_DECIMAL), text.cast("double"))
    return fast_path.otherwise(to_decimal(replace(text, lit(","))))


def is_number(text: Column) -> Column:
    """Check whether `to_number` can parse `text`. Never returns null."""
    return to_number(text).isNotNull()


def to_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd or d/M/yyyy format."""
    date_str = _trim_and_match(text, f"{_ISO_DAY}|{_DAY_FIRST}")
    year_first = regexp_replace(date_str, _DAY_FIRST, "$3-$2-$1")
    return (
        when(text.rlike(rf"\A{_ISO_DAY}\z"), text)
        .otherwise(year_first)
        .try_cast("date")
    )


def to_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp. The offset defaults to UTC and the time to midnight."""
    text = trim(text)

    def matches(pattern: str) -> Column:
        return text.rlike(rf"\A(?:{pattern})\z")

    normalized = (
        when(matches(_ISO_SECOND + _ISO_OFFSET), text)
        .when(
            matches(_ISO_MINUTE + _ISO_OFFSET),
            regexp_replace(text, _ISO_MINUTE, "$0:00"),
        )
        .when(matches(_ISO_SECOND), concat(text, lit("Z")))
        .when(matches(_ISO_MINUTE), concat(text, lit(":00Z")))
        .when(matches(_ISO_DAY), concat(text, lit("T00:00:00Z")))
    )
    return normalized.try_cast("timestamp_ltz")


def parse_score(score: Column) -> tuple[Column, Column]:
    """Parse a score such as '2–1' into home and away goals. Non-numeric parts become null."""
    parts = split(score, _SCORE_SEPARATOR)
    return to_number(get(parts, 0)), to_number(get(parts, 1))


def parse_pass_counts(text: Column) -> tuple[Column, Column]:
    """Parse completed and attempted passes from a string such as '31/44 (70%)'."""
    pattern = r"\A *([0-9]+)/([0-9]+)"
    return regexp_extract_or_null(text, pattern, 1).cast(
        "double"
    ), regexp_extract_or_null(text, pattern, 2).cast("double")


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of `timestamp`."""
    return date_from_unix_date(
        floor(unix_micros(timestamp) / _MICROS_PER_DAY).cast("int")
    )


def _trim_and_match(text: Column, pattern: str) -> Column:
    """Return the trimmed `text` if it fully matches `pattern`, otherwise null."""
    return regexp_extract_or_null(text, rf"(?U)\A\s*+({pattern})\s*+\z")
