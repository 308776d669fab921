"""The manager's report: daily, week-to-date, month-to-date and production-year-to-date KPIs."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passata.operators import efficiency, facts, kpis, report_rows
from passata.operators.evaluation import create_single_row_df
from passata.operators.kpis import FACTORY_METRICS
from passata.operators.registry import SHIFT_AREA
from passata.plans.forms import resolve_forms
from passata.plans.intake_reports import resolve_report_date
from passata.scratch import materialize
from passata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_PERIOD_START_COLUMNS = {
    "Day": "report_date",
    "WTD": "week_start_date",
    "MTD": "month_start_date",
    "YTD": "production_year_start_date",
}


def write_factory_report(
    warehouse: Warehouse, report_date: date | None = None, year_start_month: int = 1
) -> DataFrame:
    """Write the report's header, cells and ordered lines. The report date defaults to yesterday.

    Amounts of 1e18 or more cannot be summed exactly. They are excluded and listed in ``factory_report_omissions``.
    """
    day = resolve_report_date(report_date)
    header, cells = _build_header_and_cells(warehouse, day, year_start_month)
    in_report_range = F.col("day").between(
        F.least(*kpis.get_period_starts(F.lit(day), year_start_month).values()), day
    )
    omissions = kpis.find_overflow_amounts(
        warehouse.read("intake_facts"), warehouse.read("staged_drums")
    ).filter(in_report_range)
    with warehouse.atomically():
        _, written_cells, omitted_count = warehouse.publish_together(
            lambda: warehouse.replace("factory_report_header", header),
            lambda: warehouse.replace("factory_report_cells", cells),
            lambda: warehouse.replace("factory_report_omissions", omissions).count(),
        )
        warehouse.replace(
            "factory_report_lines",
            kpis.build_report_lines(written_cells, FACTORY_METRICS),
        )
    if omitted_count:
        log.warning(
            "%d amounts are too large for the report; see factory_report_omissions",
            omitted_count,
        )
    return written_cells


def read_factory_report(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the latest report's ``header``, ``cells`` and ``lines``.

    If no report has been written yet, each is an empty DataFrame with the expected schema.
    """
    header, cells = _build_header_and_cells(
        warehouse, resolve_report_date(None), year_start_month=1
    )
    schema_templates = {
        "header": header,
        "cells": cells,
        "lines": kpis.build_report_lines(cells, FACTORY_METRICS),
    }
    return {
        part: warehouse.read(f"factory_report_{part}", like=template)
        for part, template in schema_templates.items()
    }


def factory_kpi_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    report_date: date | None = None,
    year_start_month: int = 1,
) -> DataFrame:
    """Write the manager's report and return its formatted cells with alert flags. The report is not sent."""
    return write_factory_report(
        Warehouse(spark, input_dir, output_dir), report_date, year_start_month
    )


def kpi_period_matrix(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    report_date: date | None = None,
    year_start_month: int = 1,
) -> DataFrame:
    """Return the report's nine KPIs as unformatted numbers, pivoted to one column per period."""
    daily_totals = _build_daily_factory_totals(Warehouse(spark, input_dir, output_dir))
    period_totals = kpis.aggregate_period_totals(
        daily_totals, resolve_report_date(report_date), year_start_month
    )
    return kpis.pivot_by_period(
        kpis.compute_metric_cells(period_totals, FACTORY_METRICS)
    )


def plant_efficiency_kpis(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    report_date: date | None = None,
    year_start_month: int = 1,
) -> DataFrame:
    """Compute throughput, efficiency and labour productivity from shift reports, drums and the staff roster."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    shift_reports = materialize(_read_shift_reports(warehouse))
    daily_totals = kpis.union_daily_totals(
        efficiency.aggregate_daily_shifts(shift_reports),
        efficiency.aggregate_daily_labour(
            shift_reports, warehouse.read("staff_roster")
        ),
        efficiency.aggregate_daily_crews(warehouse.read("staged_drums")),
    )
    period_totals = kpis.aggregate_period_totals(
        daily_totals, resolve_report_date(report_date), year_start_month
    )
    return kpis.pivot_by_period(
        kpis.compute_metric_cells(period_totals, efficiency.PLANT_METRICS)
    )


def production_reconciliation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    year_start_month: int = 1,
) -> DataFrame:
    """Reconcile, per day, fruit accepted with fruit processed, and paste reported with paste weighed into drums."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    shift_totals = facts.aggregate_daily_shift_totals(
        _read_shift_reports(warehouse)
    ).withColumnRenamed("report_date", "day")
    return kpis.reconcile_daily_production(
        kpis.union_daily_totals(_build_daily_factory_totals(warehouse), shift_totals),
        year_start_month,
    )


def kpi_daily_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    year_start_month: int = 1,
) -> DataFrame:
    """Write ``kpi_history``: the period-to-date KPIs for every day with an intake load or a filled drum."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    history = kpis.compute_period_history(
        _build_daily_factory_totals(warehouse), FACTORY_METRICS, year_start_month
    )
    count_columns = {
        name: F.col(name).cast("bigint") for name in ("loads_received", "drums_filled")
    }
    return warehouse.replace("kpi_history", history.withColumns(count_columns))


def report_cells_formatted(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the cells of stored report result sets, each in its metric's number format."""
    return report_rows.format_cells(
        Warehouse(spark, input_dir, output_dir).read("report_rows")
    )


def report_alerts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the cells of stored report result sets that breach a red or amber threshold."""
    return report_rows.find_alerts(
        Warehouse(spark, input_dir, output_dir).read("report_rows")
    )


def report_section_layout(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the lines of stored report result sets, with a heading wherever the section changes."""
    lines = report_rows.lines(
        Warehouse(spark, input_dir, output_dir).read("report_rows")
    )
    return lines.select("report_id", "line_no", "line_type", "line_text", "row_no")


def _build_header_and_cells(
    warehouse: Warehouse, day: date, year_start_month: int
) -> tuple[DataFrame, DataFrame]:
    period_starts = kpis.get_period_starts(F.lit(day), year_start_month)
    header = create_single_row_df(
        warehouse.spark,
        **{
            _PERIOD_START_COLUMNS[name]: start.cast("string")
            for name, start in period_starts.items()
        },
    )
    period_totals = kpis.aggregate_period_totals(
        _build_daily_factory_totals(warehouse, kpis.EXACT_DECIMAL_TYPE),
        day,
        year_start_month,
    )
    cells = kpis.with_display_columns(
        kpis.compute_metric_cells(period_totals, FACTORY_METRICS)
    ).select(
        "row_no",
        "period_name",
        "section_name",
        "metric",
        "period_start",
        "metric_value",
        "cell_text",
        "alert_class",
    )
    return header, cells


def _read_shift_reports(warehouse: Warehouse) -> DataFrame:
    return facts.shift_reports(
        resolve_forms(warehouse, SHIFT_AREA).filter(warehouse.read("staged_responses"))
    )


def _build_daily_factory_totals(
    warehouse: Warehouse, amount_type: str = "double"
) -> DataFrame:
    return kpis.union_daily_totals(
        kpis.aggregate_daily_intake(warehouse.read("intake_facts"), amount_type),
        kpis.aggregate_daily_drums(warehouse.read("staged_drums"), amount_type),
    )
