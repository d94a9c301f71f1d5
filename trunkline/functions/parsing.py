"""Strict parsers for numbers and timestamps. Invalid input returns null instead of raising an error.

Spark's casts accept padding, exponents and partial dates, so every cast is guarded by a regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trunkline.functions.text import strip

MONEY_TYPE = "decimal(12,5)"

_PLAIN_DECIMAL = r"[+-]?(?:\d+\.?\d*|\.\d+)"
_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return F.when(_full_match(text, pattern), text.try_cast(data_type))


def parse_integer(text: Column, data_type: str, signs: str = "+-") -> Column:
    """Parse ASCII digits with an optional leading sign from ``signs``. The value must fit ``data_type``."""
    return _cast_if_matches(text, rf"[{signs}]?\d+", data_type)


def parse_decimal_amount(text: Column) -> Column:
    """Parse a number with an optional decimal point, rounding half up to five decimal places."""
    return _cast_if_matches(text, _PLAIN_DECIMAL, MONEY_TYPE)


def brazilian_amount(text: Column) -> Column:
    """Parse a Brazilian amount such as ``R$ 1.234,56``. Dots are thousands separators, so ``0.05`` parses as 5."""
    return parse_decimal_amount(
        F.translate(strip(F.replace(text, F.lit("R$"))), ",.", ".")
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in strict ``YYYY-MM-DD`` format as a timestamp at midnight."""
    return _cast_if_matches(text, _ISO_DATE, "timestamp_ntz")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse a valid timestamp in strict ``YYYY-MM-DD HH:MM:SS`` format."""
    return _cast_if_matches(
        text, rf"{_ISO_DATE} {_HOUR_MINUTE}:[0-5]\d", "timestamp_ntz"
    )


def portal_time(text: Column) -> Column:
    """Parse ``year-month-day`` or ``day/month/year`` followed by ``hour:minute:second``, zero-padded or not."""
    year_first = F.regexp_replace(text, r"\A(\d\d?)/(\d\d?)/(\d{4}) ", "$3-$2-$1 ")
    return _cast_if_matches(
        year_first, rf"{_YEAR}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?", "timestamp_ntz"
    )


def parse_seconds_of_day(text: Column) -> Column:
    """Parse a time in strict ``HH:MM`` or ``HH:MM:SS`` format into seconds since midnight."""
    padded = F.rpad(text, 8, ":00")
    hours, minutes, seconds = (
        padded.substr(position, 2).try_cast("int") for position in (1, 4, 7)
    )
    return F.when(
        _full_match(text, rf"{_HOUR_MINUTE}(?::[0-5]\d)?"),
        hours * 3600 + minutes * 60 + seconds,
    )
