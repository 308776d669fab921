"""Trimming helpers that handle all Unicode whitespace; Spark's built-in ``trim`` only removes spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"\p{IsWhite_Space}"

# The characters with Unicode's White_Space property.
_WHITE_SPACE = "\t\n\v\f\r \x85\xa0            " "    　"


def trim(text: Column | str) -> Column:
    """Remove leading and trailing whitespace, including tabs, newlines and non-breaking spaces."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def trim_to_null(text: Column | str) -> Column:
    """Trim text, returning null if it is blank."""
    return empty_to_null(trim(text))


def trim_to_empty(text: Column | str) -> Column:
    """Trim text, returning an empty string if it is null."""
    return null_to_empty(trim(text))


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def empty_to_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def is_blank(text: Column | str) -> Column:
    """Return whether text is null, empty or only whitespace. Never returns null."""
    return trim_to_empty(text) == ""


def truncate_message(text: Column | str, max_length: int) -> Column:
    """Truncate a message to ``max_length`` code points, returning null if it is empty."""
    return empty_to_null(F.substring(text, 1, max_length))
