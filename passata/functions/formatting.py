"""Number styles, cell formatting and alert classes for the manager report."""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CURRENCY = "currency_0"

# Maps keywords in a metric name to a number style. The first matching group wins.
_STYLE_KEYWORDS = (
    (("brix", "% good", "ratio", "productivity"), "decimal_2"),
    (("value",), CURRENCY),
    (
        ("weight", "losses", "processed", "produced", "drums", "bins", "downtime"),
        "number_2",
    ),
    (("efficiency",), "decimal_2"),
)
_DEFAULT_STYLE = "number_2"

# The manager's alert rules: (metric, direction that triggers the alert, threshold, alert class).
_ALERT_THRESHOLDS = (
    ("% good", "below", "90", "alert-red"),
    ("conversion ratio", "below", "0.20", "alert-amber"),
    ("broken bins", "above", "3", "alert-amber"),
    ("total losses", "above", "5000", "alert-red"),
)


def number_style(metric: Column | str) -> Column:
    """Return the number style for a metric, based on keywords in its name."""
    metric_name = F.lower(metric)
    styles = (
        F.when(metric_name.rlike("|".join(map(re.escape, keywords))), style)
        for keywords, style in _STYLE_KEYWORDS
    )
    return F.coalesce(*styles, F.lit(_DEFAULT_STYLE))


def alert_class(
    metric: Column | str, value: Column, denominator: Column | None = None
) -> Column:
    """Return the alert class for a metric value, or null if no threshold is breached.

    With a positive ``denominator``, the value checked is ``value / denominator``. The comparison
    avoids division, so rounding cannot push a decimal that equals a threshold across it.
    """
    metric_name = F.lower(metric)
    alerts = []
    for rule_metric, direction, threshold, alert in _ALERT_THRESHOLDS:
        bound = (
            F.expr(threshold)
            if denominator is None
            else F.expr(threshold) * denominator
        )
        is_breached = value < bound if direction == "below" else value > bound
        alerts.append(F.when((metric_name == rule_metric) & is_breached, alert))
    return F.coalesce(*alerts)


def format_cell(cell: Column, value: Column, style: Column) -> Column:
    """Return the formatted ``value``, falling back to the raw cell text and then to an empty string."""
    return F.coalesce(format_double(value, style), cell, F.lit(""))


def format_double(value: Column, style: Column) -> Column:
    """Format a finite double with thousands separators, rounding its exact binary value half to even."""
    abs_value = F.abs(value)
    # Read the sign from the string form, because comparisons cannot detect negative zero.
    sign = F.when(value.cast("string").startswith("-"), "-").otherwise("")
    integer_part = abs_value - abs_value % 1
    hundredths = _round_to_hundredths(abs_value % 1)
    is_currency = style == CURRENCY
    units = F.when(is_currency, F.rint(abs_value)).otherwise(
        integer_part + F.floor(hundredths / 100)
    )
    return _build_formatted_number(
        is_currency, sign, _format_with_commas(units), hundredths % 100
    )


def format_fraction(numerator: Column, denominator: Column, style: Column) -> Column:
    """Format the exact quotient of two decimals, rounding half to even; null unless the denominator is positive.

    Decimal division is inexact, so the rounded quotient is derived from the remainder instead.
    """
    is_currency = style == CURRENCY
    scaled = F.when(is_currency, F.abs(numerator)).otherwise(F.abs(numerator) * 100)
    sign = F.when(numerator < 0, "-").otherwise("")

    def round_half_even(remainder: Column) -> Column:
        # The remainder is modulo twice the denominator, so subtracting it always leaves an even quotient.
        even_quotient = ((scaled - remainder) / denominator).cast("decimal(30,0)")
        return (
            even_quotient
            + (remainder * 2 > denominator).cast("int")
            + (remainder * 2 >= denominator * 3).cast("int")
        )

    def format_quotient(quotient: Column) -> Column:
        units = F.when(is_currency, quotient).otherwise(F.floor(quotient / 100))
        return _build_formatted_number(
            is_currency, sign, F.format_number(units, 0), quotient % 100
        )

    return F.when(
        denominator > 0,
        _let(_let(scaled % (denominator * 2), round_half_even), format_quotient),
    )


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without duplicating the expression for ``value`` at every reference."""
    return F.transform(F.array(value), func)[0]


def _build_formatted_number(
    is_currency: Column, sign: Column, units: Column, hundredths: Column
) -> Column:
    decimals = F.concat(
        F.lit("."), F.lpad(hundredths.cast("int").cast("string"), 2, "0")
    )
    return F.concat(
        F.when(is_currency, "$").otherwise(""),
        sign,
        units,
        F.when(is_currency, "").otherwise(decimals),
    )


def _round_to_hundredths(fraction: Column) -> Column:
    """Round the exact value of ``fraction * 100`` half to even, for a fraction between 0 and 1."""
    product = fraction * 100
    # Floating-point rounding can put the product on a tie (x.5) when the exact value is not one.
    # Multiplying the fraction's high and low bits separately recovers the rounding error exactly.
    high_bits = fraction.cast("float").cast("double")
    error = (high_bits * 100 - product) + (fraction - high_bits) * 100
    return F.rint(
        product + F.when(product % 1 == 0.5, F.signum(error) / 4).otherwise(0)
    )


def _format_with_commas(units: Column) -> Column:
    """Format a non-negative, integer-valued double with exact digits and thousands separators."""
    # Beyond the bigint range Spark pads with zeros, so format the leading bits and repeatedly double
    # their three-digit groups instead. A doubled group carries at most 1, and the carry never cascades.
    num_doublings = (F.floor(F.log2(units)) - 56).cast("int")
    leading = F.format_number((units / F.pow(2, num_doublings)).cast("bigint"), 0)

    def double_groups(groups: Column, _: Column) -> Column:
        extended = F.when(groups[0] >= 500, F.array_prepend(groups, 0)).otherwise(
            groups
        )
        return F.transform(
            extended,
            lambda group, i: group * 2 % 1000
            + F.when(F.get(extended, i + 1) >= 500, 1).otherwise(0),
        )

    groups = F.aggregate(
        F.sequence(F.lit(1), num_doublings),
        F.split(leading, ",").cast("array<int>"),
        double_groups,
    )
    padded = F.array_join(
        F.transform(groups, lambda group: F.format_string("%03d", group)), ","
    )
    return F.when(units < 1e18, F.format_number(units.cast("bigint"), 0)).otherwise(
        F.regexp_replace(padded, "^0+", "")
    )
