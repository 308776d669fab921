"""UTC date and time helpers that do not depend on the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def utc_date(instant: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(instant: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return F.trunc(utc_date(instant), "month")


def utc_text(instant: Column | str) -> Column:
    """Format a timestamp as the service expects it in requests, such as ``2026-03-14T21:41:07Z``."""
    day_seconds = F.pmod(F.unix_seconds(instant), F.lit(_SECONDS_PER_DAY))
    date_part = utc_date(instant).cast("string")
    time_part = F.format_string(
        "T%02d:%02d:%02dZ",
        F.floor(day_seconds / 3600),
        F.floor(day_seconds / 60) % 60,
        day_seconds % 60,
    )
    return F.concat(date_part, time_part)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def subtract_overlap(instant: Column | str, overlap: timedelta) -> Column:
    """Subtract ``overlap`` from a timestamp, truncating to whole seconds."""
    return F.timestamp_seconds(F.unix_seconds(instant) - int(overlap.total_seconds()))


def ensure_timezone(moment: datetime | None) -> datetime | None:
    """Return a timezone-aware datetime, treating naive input as UTC."""
    return moment and moment.replace(tzinfo=moment.tzinfo or UTC)


def timestamp_literal(moment: datetime | None) -> Column:
    return F.lit(ensure_timezone(moment)).cast("timestamp")


def collected_instant(moment: datetime | None) -> datetime | None:
    """Convert a collected timestamp, which Spark returns as naive local time, to timezone-aware UTC."""
    return moment and moment.astimezone(UTC)
