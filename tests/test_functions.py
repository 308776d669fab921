"""Test column functions on fixed examples and fuzz them against plain Python equivalents."""

import random
import struct
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from passata.functions import formatting, parsing, text
from passata.functions.utc import utc_date, utc_text
from tests.awkward import DATES, TIMESTAMPS, NUMBERS, TIMES
from tests.brute_force import values as v
from tests.support import collect_rows, utc


def evaluate(spark, function, *columns):
    """Apply a column function to the given lists, one per column, and return the result for each row."""
    df = spark.createDataFrame(
        pa.table({f"c{index}": column for index, column in enumerate(columns)})
    )
    return [
        row["result"]
        for row in collect_rows(
            df.select(function(*map(F.col, df.columns)).alias("result"))
        )
    ]


@pytest.fixture(scope="module")
def mistyped():
    """Generate fuzzed inputs by replacing, inserting or deleting up to two characters in valid values."""
    rng = random.Random(7)
    valid_values = [
        *f"{DATES}|{TIMES}|{NUMBERS}".split("|"),
        *(value for value in TIMESTAMPS if isinstance(value, str)),
    ]
    samples = [
        None,
        "",
        v.WHITE_SPACE,
        f"{v.WHITE_SPACE}1{v.WHITE_SPACE}",
        "\x1f1",
        "​1",
    ]
    for sample in rng.choices(valid_values, k=20_000):
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(sample) + 1)
            typo = rng.choice(["", *"0011239 \n\xa0-/:.,+eTZ"])
            sample = sample[:position] + typo + sample[position + rng.randrange(2) :]
        samples.append(sample)
    return samples


PARSERS = {
    "trim": (text.trim_to_empty, v.trim),
    "double": (parsing.parse_double, v.double),
    "decimal": (parsing.parse_decimal, v.decimal),
    "time": (parsing.parse_time, v.clock),
    "24-hour time": (
        lambda value: parsing.parse_time(value, am_pm=False),
        lambda value: v.clock(value, am_pm=False),
    ),
    "intake date": (
        lambda value: parsing.parse_date(value, parsing.INTAKE_DATE_FORMATS),
        lambda x: v.day(x, v.DAY_FIRST_FORMATS),
    ),
    "shift date": (
        lambda value: parsing.parse_date(value, parsing.SHIFT_DATE_FORMATS),
        lambda x: v.day(x, v.MONTH_FIRST_FORMATS),
    ),
    "instant": (parsing.parse_instant, v.instant),
}


@pytest.mark.parametrize("reader", PARSERS)
def test_parsers_match_python_reference(spark, mistyped, reader):
    spark_parser, reference_parser = PARSERS[reader]
    results = zip(mistyped, evaluate(spark, spark_parser, mistyped), strict=True)
    assert [
        (raw, parsed) for raw, parsed in results if parsed != reference_parser(raw)
    ][:10] == []


@pytest.mark.parametrize(
    ("patterns", "days"),
    [
        (parsing.INTAKE_DATE_FORMATS, [(4, 3), (12, 25), None, (3, 4), (3, 4), None]),
        (
            parsing.SHIFT_DATE_FORMATS,
            [(3, 4), (12, 25), (12, 25), (3, 4), (3, 4), None],
        ),
        (parsing.DRUM_DATE_FORMATS, [(3, 4), None, (12, 25), (3, 4), None, None]),
        (parsing.DRUM_TABLE_DATE_FORMATS, [(3, 4), None, (12, 25), None, None, None]),
    ],
)
def test_date_format_precedence_per_form_type(spark, patterns, days):
    inputs = [
        "03/04/2026",
        "25/12/2026",
        "12/25/2026",
        "2026-03-04",
        "4-3-2026",
        "31/02/2026",
    ]
    actual = evaluate(spark, lambda value: parsing.parse_date(value, patterns), inputs)
    assert actual == [day and date(2026, *day) for day in days]


def test_parse_decimal_does_not_hang_on_extreme_exponents_or_long_strings(spark):
    padding = " " * 1_000_000
    inputs = [
        "1e-999999999",
        "1e99999999999",
        "0e999",
        "1" * 1_000_000,
        f"{padding}1",
        f"1{padding}1",
    ]
    assert evaluate(spark, parsing.parse_decimal, inputs) == [0, None, 0, None, 1, None]


def test_utc_date_and_utc_text(spark):
    timestamps = [
        utc(2026, 3, 14, 23, 59, 59, 999_999),
        utc(2026, 3, 15),
        utc(1969, 12, 31, 1, 2, 3, 4),
    ]
    assert evaluate(spark, utc_date, timestamps) == [
        timestamp.date() for timestamp in timestamps
    ]
    assert evaluate(spark, utc_text, timestamps) == [
        f"{timestamp:%Y-%m-%dT%H:%M:%SZ}" for timestamp in timestamps
    ]


@pytest.mark.parametrize(
    ("style", "template"), [("currency_0", "${:,.0f}"), ("number_2", "{:,.2f}")]
)
def test_format_double_rounds_exact_binary_value(spark, style, template):
    rng = random.Random(11)
    values = [
        0.0,
        -0.0,
        -0.001,
        0.005,
        0.995,
        999.995,
        5e-324,
        1e18,
        1e23,
        2.0**63,
        1.7976931348623157e308,
    ]
    values += [rng.randrange(-(10**7), 10**7) / 1000 for _ in range(5000)] + [
        n / 1000 for n in range(5, 3000, 10)
    ]
    values += [rng.uniform(-1, 1) * 10.0 ** rng.randrange(-5, 25) for _ in range(5000)]
    values += [
        struct.unpack("d", struct.pack("Q", rng.randrange(0x7FF << 52)))[0]
        for _ in range(50)
    ]
    actual = evaluate(
        spark, lambda value: formatting.format_double(value, F.lit(style)), values
    )
    assert actual == [template.format(value) for value in values]


def test_format_fraction_rounds_half_to_even(spark):
    pairs = [
        (Decimal(numerator) / 1000, Decimal(denominator))
        for numerator in range(0, 2_000_000, 4995)
        for denominator in (1, 3, 8, 200)
    ]
    actual = evaluate(
        spark,
        lambda a, b: formatting.format_fraction(a, b, F.lit("number_2")),
        *zip(*pairs, strict=True),
    )
    assert actual == [
        f"{Decimal(round(Fraction(numerator) / Fraction(denominator) * 100)) / 100:,.2f}"
        for numerator, denominator in pairs
    ]
