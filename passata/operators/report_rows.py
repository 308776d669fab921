"""Prepare result sets of the manager's report for display: cells, alerts and section headings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passata.functions.formatting import alert_class, format_cell, number_style
from passata.functions.parsing import parse_double
from passata.functions.text import is_blank
from passata.operators.evaluation import with_column_no_pushdown
from passata.operators.kpis import PERIODS
from passata.operators.sequences import OrderedGroups

_CELL_KEY = ("report_id", "row_no", "period_name")


def drop_spacer_rows(report_df: DataFrame) -> DataFrame:
    """Drop rows that have neither a section nor a metric, and replace null names with empty strings."""
    return report_df.filter(~(is_blank("section_name") & is_blank("metric"))).fillna(
        "", ["section_name", "metric"]
    )


def cells(report_df: DataFrame) -> DataFrame:
    """Unpivot each row into one row per period, with its ``cell`` and, if numeric, its ``metric_value``."""
    renamed_df = report_df.withColumnsRenamed(
        {column: period for period, column in PERIODS.items()}
    )
    id_columns = [name for name in renamed_df.columns if name not in PERIODS]
    unpivoted_df = renamed_df.unpivot(id_columns, list(PERIODS), "period_name", "cell")
    return with_column_no_pushdown(
        unpivoted_df, "metric_value", parse_double(F.col("cell"))
    )


def format_cells(report_df: DataFrame) -> DataFrame:
    """Format the cells of all non-spacer rows as text, using each metric's number style."""
    styled_df = drop_spacer_rows(report_df).withColumn(
        "number_style", number_style("metric")
    )
    cell_text = format_cell(F.col("cell"), F.col("metric_value"), F.col("number_style"))
    return cells(styled_df).select(
        *_CELL_KEY,
        "section_name",
        "metric",
        "number_style",
        cell_text.alias("cell_text"),
    )


def find_alerts(report_df: DataFrame) -> DataFrame:
    """Return the cells that breach one of the manager's alert thresholds."""
    alert = alert_class("metric", F.col("metric_value"))
    classified_df = cells(report_df).select(
        *_CELL_KEY, "report_date", "metric", "metric_value", alert.alias("alert_class")
    )
    return classified_df.filter(F.col("alert_class").isNotNull())


def lines(report_df: DataFrame) -> DataFrame:
    """Build each report's numbered lines: one per row, preceded by a heading wherever the section changes.

    A row without a section continues the current one. Other columns are kept on both line types.
    """
    section = F.nullif(F.col("section_name"), F.lit(""))
    is_section_start = section.isNotNull() & ~section.eqNullSafe(
        F.col("current_section")
    )
    line_types = F.when(is_section_start, F.lit(["heading", "metric"])).otherwise(
        F.lit(["metric"])
    )
    exploded_df = (
        OrderedGroups.by_position(drop_spacer_rows(report_df), ["report_id"], "row_no")
        .with_last_before("current_section", section)
        .with_sum_before("earlier_lines", F.size(line_types))
        .rows.select("*", F.posexplode(line_types).alias("offset", "line_type"))
    )
    return exploded_df.select(
        *report_df.columns,
        (F.col("earlier_lines") + F.col("offset") + 1).cast("int").alias("line_no"),
        "line_type",
        F.when(F.col("line_type") == "heading", section)
        .otherwise(F.col("metric"))
        .alias("line_text"),
    )
