"""Pivot responses from long format (one row per answer) to wide format (one typed column per field)."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passata.functions import parsing
from passata.functions.reuse import built_once
from passata.functions.text import trim, trim_to_null

# Parses a column's value from the selected response, passed as a struct.
FieldParser = Callable[[Column], Column]


@dataclass(frozen=True)
class Field:
    """Maps a trimmed response label, and its known misspellings, to an output column."""

    column: str
    label: str
    read: FieldParser
    aliases: tuple[str, ...] = ()


Fields = tuple[Field, ...]


def pivot_fields(
    responses: DataFrame, keys: Sequence[str], fields: Fields, order_by: Sequence[str]
) -> DataFrame:
    """Pivot to one row per key, keeping each field's greatest answer by ``order_by``, even if its value is null.

    Parsers receive a struct of the ``order_by`` columns. This is a single aggregation with partial
    aggregation before the shuffle, and only the selected answers are parsed.
    """
    answers = responses.select(
        *keys, trim("label").alias("label"), F.struct(*order_by).alias("answer")
    )
    return (
        answers.groupBy(*keys)
        .agg(*winning_answers(fields))
        .select(*keys, *readings(fields))
    )


@built_once
def winning_answers(fields: Fields) -> tuple[Column, ...]:
    """Build aggregate expressions over ``label`` and ``answer`` that select each field's greatest answer."""
    label, answer = F.col("label"), F.col("answer")
    return tuple(
        F.max(F.when(label.isin(get_field_labels([field])), answer)).alias(field.column)
        for field in fields
    )


@built_once
def readings(fields: Fields) -> tuple[Column, ...]:
    """Build expressions that parse the columns from :func:`winning_answers` into typed values."""
    return tuple(
        field.read(F.col(field.column)).alias(field.column) for field in fields
    )


def get_field_columns(fields: Sequence[Field]) -> list[str]:
    return [field.column for field in fields]


def get_field_labels(fields: Sequence[Field]) -> list[str]:
    return [label for field in fields for label in (field.label, *field.aliases)]


def text(answer: Column) -> Column:
    """Return the trimmed text, or null if it is blank."""
    return trim_to_null(answer["value_text"])


def time(answer: Column) -> Column:
    """Parse the text as a time of day."""
    return parsing.parse_time(answer["value_text"])


def date(patterns: Sequence[str]) -> FieldParser:
    """Return a parser that converts the text to a date using the first matching pattern."""
    return lambda answer: parsing.parse_date(answer["value_text"], patterns)


def number(answer: Column) -> Column:
    """Parse the text as a double, treating commas as thousands separators."""
    return parsing.parse_double(parsing.remove_commas(answer["value_text"]))


def amount(answer: Column) -> Column:
    """Parse the text like :func:`number`, but as a decimal so that sums are exact."""
    return parsing.parse_decimal(parsing.remove_commas(answer["value_text"]))


def staged_number(answer: Column) -> Column:
    """Return the staged numeric value, falling back to the text parsed as a double."""
    return F.coalesce(
        answer["value_numeric"].cast("double"),
        parsing.parse_double(answer["value_text"]),
    )


def staged_number_or_text(answer: Column) -> Column:
    """Return the staged numeric value as a string with six decimal places, falling back to the text."""
    return F.coalesce(answer["value_numeric"].cast("string"), text(answer))
