"""Strict parsing and formatting of ids and timestamps.

Malformed input yields null and never raises. Timestamps are timezone-naive and represent UTC;
nothing here depends on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat_ws,
    lit,
    make_dt_interval,
    substring_index,
    when,
)

VALUE_KINDS = ("null", "int", "bigint", "double", "timestamp", "string")

_MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
_YEAR = r"(?!0000)\d{4}"
_HOUR = r"(?:[01]\d|2[0-3])"
_CLOCK = rf"{_HOUR}:[0-5]\d:[0-5]\d"
_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike `$`, this allows no trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_id(text: Column) -> Column:
    """Parse a string of ASCII digits as a 64-bit integer."""
    return when(is_full_match(text, r"\d++"), text.try_cast("bigint"))


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits as an integer of the given type."""
    return when(is_full_match(text, r"[+-]?\d++"), text.try_cast(data_type))


def parse_time(text: Column) -> Column:
    """Parse a valid timestamp in the exact format yyyy-MM-dd HH:mm:ss."""
    is_well_formed = is_full_match(text, rf"{_YEAR}-\d\d-\d\d {_CLOCK}")
    return when(is_well_formed, text.try_cast("timestamp_ntz"))


def parse_day(text: Column) -> Column:
    """Parse a timestamp with `parse_time` and return its date."""
    return parse_time(text).cast("date")


def parse_service_time(text: Column) -> Column:
    """Parse a timestamp like "Wed Mar 14 12:00:01 -0500 2018" to UTC, ignoring the weekday."""
    pattern = rf"[A-Za-z]{{3}} (?:{'|'.join(_MONTHS)}) \d\d {_CLOCK} [+-]{_HOUR}[0-5]\d {_YEAR}"
    month = array_position(lit(_MONTHS), text.substr(5, 3)).cast("string")
    local_time = concat_ws("-", text.substr(27, 4), month, text.substr(9, 11))
    sign = when(text.substr(21, 1) == "-", -1).otherwise(1)
    offset = sign * (
        text.substr(22, 2).try_cast("int") * 60 + text.substr(24, 2).try_cast("int")
    )
    utc_time = local_time.try_cast("timestamp_ntz") - make_dt_interval(mins=offset)
    return when(is_full_match(text, pattern), utc_time)


def epoch() -> Column:
    """Return the Unix epoch as a `timestamp_ntz` literal."""
    return lit("1970-01-01").cast("timestamp_ntz")


def format_time(timestamp: Column) -> Column:
    """Format as yyyy-MM-dd HH:mm:ss. Unlike `date_format`, times in a DST gap are not shifted."""
    return substring_index(timestamp.cast("string"), ".", 1)


def value_kind(text: Column) -> Column:
    """Infer the narrowest type in `VALUE_KINDS` that can represent the untrimmed string."""
    integer = parse_integer(text)
    return (
        when(text.isNull(), "null")
        .when(integer.between(-(2**31), 2**31 - 1), "int")
        .when(integer.isNotNull(), "bigint")
        .when(is_full_match(text, _DECIMAL), "double")
        .when(parse_time(text).isNotNull(), "timestamp")
        .otherwise("string")
    )
