"""Daily, week-to-date, month-to-date and production-year-to-date KPIs.

Facts are first aggregated into additive daily totals, which are then rolled up by period. Every
metric is a total or a ratio of two totals, so the facts are scanned once for any number of metrics.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passata.functions.formatting import alert_class, format_fraction, number_style
from passata.functions.text import null_to_empty
from passata.operators.evaluation import create_single_row_df
from passata.operators.intake import (
    BRIX_COL,
    NET_WEIGHT_COL,
    ROTTEN_WEIGHT_COL,
    TOTAL_VALUE_COL,
)

# Maps each period to its column in a report's result set.
PERIODS = {
    "Day": "day_value",
    "WTD": "wtd_value",
    "MTD": "mtd_value",
    "YTD": "ytd_value",
}

# Decimal sums are exact, so reported values never depend on row order.
EXACT_DECIMAL_TYPE = "decimal(24,6)"


@dataclass(frozen=True)
class Metric:
    """A report metric: an SQL expression over the period's totals, optionally divided by another.

    The value is null unless the denominator is positive.
    """

    section: str
    name: str
    column: str
    amount: str
    per: str = "1"


FACTORY_METRICS = (
    Metric("Intake", "Loads Received", "loads_received", "loads"),
    Metric("Intake", "Net Weight", "net_weight", "net"),
    Metric("Intake", "Total Value", "total_value", "value"),
    Metric("Intake", "Average Brix", "average_brix", "brix", per="brix_readings"),
    Metric("Intake", "% Good", "pct_good", "100 * (net - rotten)", per="net"),
    Metric("Production", "Drums Filled", "drums_filled", "drums"),
    Metric("Production", "Paste Produced", "paste_produced", "paste"),
    Metric("Production", "Conversion Ratio", "conversion_ratio", "paste", per="net"),
    Metric("Losses", "Total Losses", "total_losses", "rotten"),
)


def get_period_starts(day: Column, year_start_month: int = 1) -> dict[str, Column]:
    """Return the start date of each period containing ``day``. Weeks start on Monday."""
    if not 1 <= year_start_month <= 12:
        raise ValueError(
            f"year_start_month must be from 1 to 12, not {year_start_month}"
        )
    month_offset = year_start_month - 1
    return {
        "Day": day,
        "WTD": F.trunc(day, "week"),
        "MTD": F.trunc(day, "month"),
        "YTD": F.add_months(
            F.trunc(F.add_months(day, -month_offset), "year"), month_offset
        ),
    }


def aggregate_daily_intake(loads: DataFrame, amount_type: str = "double") -> DataFrame:
    """Aggregate delivered loads into daily totals, summed as ``amount_type``."""
    amount_columns = {
        "net": NET_WEIGHT_COL,
        "rotten": ROTTEN_WEIGHT_COL,
        "value": TOTAL_VALUE_COL,
        "brix": BRIX_COL,
    }
    return loads.groupBy(F.col("intake_date").alias("day")).agg(
        F.count("*").alias("loads"),
        F.count(BRIX_COL).alias("brix_readings"),
        *(
            F.sum(F.col(column).try_cast(amount_type)).alias(name)
            for name, column in amount_columns.items()
        ),
    )


def aggregate_daily_drums(drums: DataFrame, amount_type: str = "double") -> DataFrame:
    """Aggregate filled drums into daily totals, summed as ``amount_type``."""
    return drums.groupBy(F.col("start_date").alias("day")).agg(
        F.count("*").alias("drums"),
        F.sum(F.col("content_weight").try_cast(amount_type)).alias("paste"),
    )


def find_overflow_amounts(loads: DataFrame, drums: DataFrame) -> DataFrame:
    """Return the amounts that overflow ``EXACT_DECIMAL_TYPE``, with their ``day``. These can only be data entry errors."""
    load_amounts = loads.unpivot(
        ["submission_id", "intake_date"],
        [NET_WEIGHT_COL, ROTTEN_WEIGHT_COL, TOTAL_VALUE_COL, BRIX_COL],
        "measure",
        "amount",
    )
    drum_amounts = drums.unpivot(
        ["submission_id", "start_date"], ["content_weight"], "measure", "amount"
    )
    amounts = load_amounts.union(drum_amounts).withColumnRenamed("intake_date", "day")
    return amounts.filter(
        F.col("amount").isNotNull()
        & F.col("amount").try_cast(EXACT_DECIMAL_TYPE).isNull()
    )


def union_daily_totals(*sources: DataFrame) -> DataFrame:
    """Union the daily totals of several sources, dropping rows with a null date."""
    combined_df = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), sources
    )
    return combined_df.filter(F.col("day").isNotNull())


def aggregate_period_totals(
    daily_totals: DataFrame, report_date: date, year_start_month: int = 1
) -> DataFrame:
    """Aggregate totals for the four periods ending on ``report_date``. Returns four rows even for empty input."""
    period_end = F.lit(report_date)
    period_starts = get_period_starts(period_end, year_start_month)
    # These constant bounds are pushed down to the fact table scans.
    recent_df = daily_totals.filter(
        F.col("day").between(F.least(*period_starts.values()), period_end)
    )
    placeholder_df = create_single_row_df(daily_totals.sparkSession, day=period_end)
    return (
        _explode_periods(
            recent_df.unionByName(placeholder_df, allowMissingColumns=True),
            period_starts,
        )
        .filter(F.col("day") >= F.col("period_start"))
        .groupBy("period_name", "period_start")
        .agg(*_sum_total_columns(daily_totals))
    )


def compute_period_history(
    daily_totals: DataFrame, metrics: Sequence[Metric], year_start_month: int = 1
) -> DataFrame:
    """Compute period-to-date metrics for every day. Each window partition is one period, so at most 366 rows."""
    day = F.col("day")
    period_window = Window.partitionBy("period_name", "period_start").orderBy(day)
    daily_df = _explode_periods(
        daily_totals.groupBy(day).agg(*_sum_total_columns(daily_totals)),
        get_period_starts(day, year_start_month),
    )
    return daily_df.withColumns(
        {
            name: F.sum(name).over(period_window)
            for name in _get_total_column_names(daily_totals)
        }
    ).select(
        day.alias("report_date"),
        "period_name",
        "period_start",
        *(
            _safe_divide(F.expr(metric.amount), F.expr(metric.per)).alias(metric.column)
            for metric in metrics
        ),
    )


def reconcile_daily_production(
    daily_totals: DataFrame, year_start_month: int = 1
) -> DataFrame:
    """Reconcile daily fruit and paste totals from deliveries and drums against the shift reports.

    Differences are also accumulated over the production year, where day-to-day carryover cancels out.
    """
    fruit = F.col("net") - F.col("rotten")
    paste = F.col("paste")
    gaps = {
        "fruit_gap": fruit - F.col("fruit_processed"),
        "paste_gap": F.col("paste_produced") - paste,
    }
    ytd_window = Window.partitionBy(
        get_period_starts(F.col("day"), year_start_month)["YTD"]
    ).orderBy("day")
    daily_df = daily_totals.groupBy("day").agg(*_sum_total_columns(daily_totals))
    return daily_df.select(
        F.col("day").alias("report_date"),
        F.col("loads").alias("load_count"),
        F.col("drums").alias("drums_filled"),
        "shift_reports",
        fruit.alias("fruit_accepted_kg"),
        F.col("fruit_processed").alias("fruit_processed_kg"),
        F.col("paste_produced").alias("paste_reported_kg"),
        paste.alias("paste_drummed_kg"),
        *(gap.alias(f"{name}_kg") for name, gap in gaps.items()),
        *(
            F.sum(gap).over(ytd_window).alias(f"{name}_ytd_kg")
            for name, gap in gaps.items()
        ),
    )


def compute_metric_cells(totals: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Return one row per metric and period with its ``metric_value``, numerator and denominator."""
    metric_structs = (
        F.struct(
            F.lit(row_no).alias("row_no"),
            F.lit(metric.section).alias("section_name"),
            F.lit(metric.name).alias("metric"),
            F.expr(metric.amount).alias("amount"),
            F.expr(metric.per).alias("per"),
        )
        for row_no, metric in enumerate(metrics, start=1)
    )
    cells = totals.select(
        "period_name", "period_start", F.inline(F.array(*metric_structs))
    )
    return cells.withColumn("metric_value", _safe_divide(F.col("amount"), F.col("per")))


def with_display_columns(cells: DataFrame) -> DataFrame:
    """Add ``cell_text`` and ``alert_class`` to cells computed from exact totals, with nulls as empty strings."""
    numerator = F.col("amount")
    denominator = F.col("per")
    return cells.withColumns(
        {
            "cell_text": null_to_empty(
                format_fraction(numerator, denominator, number_style("metric"))
            ),
            "alert_class": null_to_empty(
                F.when(denominator > 0, alert_class("metric", numerator, denominator))
            ),
        }
    ).drop("amount", "per")


def pivot_by_period(cells: DataFrame) -> DataFrame:
    """Pivot cells into a report's result set: one row per metric, one column per period."""
    return cells.groupBy("row_no", "section_name", "metric").agg(
        *_build_period_columns("metric_value", "value")
    )


def build_report_lines(cells: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Build ordered report lines from formatted cells, with a heading before each section."""
    layout = []
    for section, section_metrics in groupby(
        enumerate(metrics, start=1), key=lambda entry: entry[1].section
    ):
        layout += [
            ("heading", section, None),
            *(("metric", metric.name, row_no) for row_no, metric in section_metrics),
        ]
    lines = F.array(
        *(
            F.struct(*map(F.lit, (line_no, *line)))
            for line_no, line in enumerate(layout, start=1)
        )
    )
    layout_df = create_single_row_df(cells.sparkSession, lines=lines).select(
        F.inline("lines")
    )
    pivoted_df = cells.groupBy("row_no").agg(
        *_build_period_columns("cell_text", "text"),
        *_build_period_columns("alert_class", "alert"),
    )
    report_df = layout_df.toDF("line_no", "line_type", "line_text", "row_no").join(
        pivoted_df, "row_no", "left"
    )
    return report_df.drop("row_no").orderBy("line_no")


def _build_period_columns(column: str, suffix: str) -> list[Column]:
    return [
        F.max(F.when(F.col("period_name") == period, F.col(column))).alias(
            f"{period.lower()}_{suffix}"
        )
        for period in PERIODS
    ]


def _explode_periods(
    daily_totals: DataFrame, period_starts: dict[str, Column]
) -> DataFrame:
    periods = (
        F.struct(F.lit(name).alias("period_name"), start.alias("period_start"))
        for name, start in period_starts.items()
    )
    return daily_totals.select("*", F.inline(F.array(*periods)))


def _get_total_column_names(daily_totals: DataFrame) -> list[str]:
    return [name for name in daily_totals.columns if name != "day"]


def _sum_total_columns(daily_totals: DataFrame) -> list[Column]:
    return [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in _get_total_column_names(daily_totals)
    ]


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.when(denominator > 0, numerator.cast("double") / denominator)
