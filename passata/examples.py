"""Example reports pinned to a fixed date so that their output is reproducible.

The underlying reports default to yesterday when no ``report_date`` is given.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from passata.plans import intake_reports, manager_reports

EXAMPLE_DAY = date(2026, 3, 14)


def daily_intake_report(spark: SparkSession, input_dir: str) -> DataFrame:
    return intake_reports.daily_intake_report(spark, input_dir, report_date=EXAMPLE_DAY)


def factory_kpi_report(spark: SparkSession, input_dir: str) -> DataFrame:
    return manager_reports.factory_kpi_report(spark, input_dir, report_date=EXAMPLE_DAY)


def kpi_period_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    return manager_reports.kpi_period_matrix(spark, input_dir, report_date=EXAMPLE_DAY)


def plant_efficiency_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    return manager_reports.plant_efficiency_kpis(
        spark, input_dir, report_date=EXAMPLE_DAY
    )
