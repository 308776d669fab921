"""Parse numbers, dates, times and timestamps from manually entered text. Invalid input returns null.

Every parser validates the format with a regular expression before casting. Spark's casts are too
lenient here (``1d`` is a valid double, ``2026`` a valid date), and a failed cast builds an exception,
which is far too slow for a column in which most values are of another type.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from passata.functions.text import SPACE, trim

DECIMAL = "decimal(18,6)"

# Date formats for each form type, in the order they are tried.
INTAKE_DATE_FORMATS = ("Y-m-d", "d/m/Y", "d-m-Y", "Y/m/d")
SHIFT_DATE_FORMATS = ("Y-m-d", "m/d/Y", "d/m/Y", "d-m-Y", "Y/m/d")
DRUM_DATE_FORMATS = ("m/d/Y", "Y-m-d")
DRUM_TABLE_DATE_FORMATS = ("m/d/Y",)
ISO_DATE_FORMATS = ("Y-m-d",)


def _anchor_pattern(pattern: str) -> str:
    return rf"^{SPACE}*+{pattern}{SPACE}*+\z"


_DATE_FIELDS = {
    "Y": r"(?!0000)\d{4}",
    "m": r"(?:1[0-2]|0?[1-9])",
    "d": r"(?:3[01]|[12]\d|0?[1-9])",
}
_DATE_LIKE = _anchor_pattern(r"(\d{1,4})\D(\d{1,2})\D(\d{1,4})")
_NUMBER = _anchor_pattern(r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?")
_TIME_24H = _anchor_pattern(r"(?:[01]?\d|2[0-3])(?::[0-5]?\d){1,2}")
_TIME_12H = _anchor_pattern(rf"((?:1[0-2]|0?[1-9]):[0-5]?\d){SPACE}++([AaPp][Mm])")
_ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_ISO_DATETIME = _anchor_pattern(
    rf"({_ISO_DATE}[T ]\d\d:\d\d:\d\d(?:\.\d++)?)(?:Z|[+-]\d\d:\d\d)?"
)

# Fast path: nearly all values match these patterns and can be cast directly, which is much cheaper.
_SIMPLE_NUMBER = r"^-?\d{1,12}(?:\.\d{1,20})?\z"
_SIMPLE_UTC_TIMESTAMP = rf"^{_ISO_DATE}T\d\d:\d\d:\d\dZ\z"


def remove_commas(text: Column) -> Column:
    """Remove thousands separators, as the lenient loaders do before parsing a number."""
    return F.replace(text, F.lit(","))


def parse_double(text: Column) -> Column:
    """Parse ASCII digits with an optional sign, decimal point and exponent as a double; null on overflow."""
    value = trim(text).try_cast("double")
    return F.when(text.rlike(_NUMBER), F.when(F.abs(value) < float("inf"), value))


def parse_decimal(text: Column) -> Column:
    """Parse a number as ``decimal(18,6)``, rounding half away from zero; null on overflow."""
    trimmed = trim(text)
    abs_value = F.abs(trimmed.try_cast("double"))
    # Exact conversion of a value such as 1e-99999999, or one with a million digits, would stall the task.
    bounded_text = (
        F.when(text.rlike(_SIMPLE_NUMBER), text)
        .when(abs_value < 1e-7, "0")
        .when(abs_value < 1e13, trimmed)
    )
    return F.when(text.rlike(_NUMBER), bounded_text.try_cast(DECIMAL))


def looks_like_date(text: Column) -> Column:
    """Return whether text could be a date. This is a cheap prefilter with no false negatives."""
    return text.rlike(_DATE_LIKE)


def parse_date(text: Column, formats: Sequence[str]) -> Column:
    """Parse a date using the first format, such as ``d/m/Y``, that yields a valid calendar date."""
    replacements = []
    for date_format in formats:
        regex = _anchor_pattern(
            "".join(
                _DATE_FIELDS.get(symbol, re.escape(symbol)) for symbol in date_format
            )
        )
        iso_replacement = "-".join(
            f"${date_format[::2].index(field) + 1}" for field in "Ymd"
        )
        replacements.append(F.when(text.rlike(regex), iso_replacement))
    # One cast is enough: a day that is invalid for its month is above 28, so no other format reads it as a month.
    iso_date = F.regexp_replace(text, _DATE_LIKE, F.coalesce(*replacements))
    return F.when(looks_like_date(text), iso_date.try_cast("date"))


def parse_time(text: Column, am_pm: bool = True) -> Column:
    """Normalize ``H:M``, ``H:M:S`` or, with ``am_pm``, ``h:M AM`` to an ``HH:mm:ss`` string."""
    timestamp = F.when(
        text.rlike(_TIME_24H), F.to_timestamp_ntz(trim(text), F.lit("H:m[:s]"))
    )
    if am_pm:
        normalized = F.regexp_replace(text, _TIME_12H, "$1 $2")
        timestamp = timestamp.when(
            text.rlike(_TIME_12H), F.to_timestamp_ntz(normalized, F.lit("h:m a"))
        )
    return F.substring_index(timestamp.cast("string"), " ", -1)


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 date or datetime. Values without an offset are UTC, regardless of the session time zone."""
    utc_string = F.when(
        text.rlike(_ISO_DATETIME), F.regexp_replace(text, _ISO_DATETIME, "$1Z")
    ).when(
        text.rlike(_anchor_pattern(_ISO_DATE)),
        F.concat(trim(text), F.lit("T00:00:00Z")),
    )
    # Apply the offset separately, because the cast rejects offsets beyond 18 hours.
    offset_text = F.right(trim(text), F.lit(6))
    minutes = offset_text.substr(2, 2).try_cast("int") * 60 + offset_text.substr(
        5, 2
    ).try_cast("int")
    signed_minutes = F.when(
        minutes < 24 * 60,
        minutes * F.when(offset_text.startswith("-"), -1).otherwise(1),
    )
    offset_minutes = F.when(offset_text.rlike(r"^[+-]\d\d:"), signed_minutes).otherwise(
        0
    )
    fallback = utc_string.try_cast("timestamp") - F.make_dt_interval(
        mins=offset_minutes
    )
    return F.when(
        text.rlike(_SIMPLE_UTC_TIMESTAMP), text.try_cast("timestamp")
    ).otherwise(fallback)
