"""Jobs for the daily intake report and for its measures across all days and growers."""

from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passata.operators import intake
from passata.scratch import materialize
from passata.sources.warehouse import Warehouse


def resolve_report_date(report_date: date | None) -> date:
    """Return ``report_date``, defaulting to yesterday in UTC (the last complete day)."""
    return report_date or datetime.now(UTC).date() - timedelta(days=1)


def daily_intake_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    report_date: date | None = None
) -> DataFrame:
    """Write one day's summary, quality breakdown, exception counts and exception list.

    Returns the day's measures in a single row. All four tables are written even if the day has no loads.
    """
    tables = Warehouse(spark, input_dir, output_dir)
    report_day = F.lit(resolve_report_date(report_date))
    loads = tables.read("intake_facts").filter(F.col("intake_date") == report_day)
    measure_names = dict.fromkeys(
        (
            *intake.SUMMARY_MEASURES,
            *intake.QUALITY_MEASURES,
            *intake.EXCEPTION_COUNTS,
            "exception_loads",
        )
    )
    measures = materialize(
        loads.agg(report_day.alias("report_date"), *intake.get_measures(*measure_names))
    )
    reports = {
        "intake_report_summary": measures.select(
            "report_date", *intake.SUMMARY_MEASURES
        ),
        "intake_report_quality": measures.select(
            "report_date", *intake.QUALITY_MEASURES
        ),
        "intake_report_exception_counts": measures.select(
            "report_date", *intake.EXCEPTION_COUNTS
        ),
        "intake_report_exceptions": intake.exceptions(loads).orderBy(
            "submission_number", "submission_id"
        ),
    }
    tables.publish_together(
        *(partial(tables.replace, table_name, df) for table_name, df in reports.items())
    )
    return measures.drop("total_weight_kg")


def intake_acceptable_weights(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each load's acceptable (non-rotten) weight and its percentage of the net weight."""
    return intake.with_acceptable_weight(
        _read_intake_facts(spark, input_dir, output_dir)
    ).select(
        "submission_id",
        "intake_date",
        intake.NET_WEIGHT_COL,
        intake.ROTTEN_WEIGHT_COL,
        "acceptable_weight_kg",
        "acceptable_pct",
    )


def intake_daily_summary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate load count, weight, value and average price, brix and pH by day."""
    return intake.aggregate_daily_measures(
        _read_intake_facts(spark, input_dir, output_dir), *intake.SUMMARY_MEASURES
    )


def intake_quality_breakdown(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate acceptable and rotten weight, their shares and the value received by day."""
    return intake.aggregate_daily_measures(
        _read_intake_facts(spark, input_dir, output_dir), *intake.QUALITY_MEASURES
    )


def intake_exception_counts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the loads per day with high rot, low brix, missing weight or missing value."""
    return intake.aggregate_daily_measures(
        _read_intake_facts(spark, input_dir, output_dir), *intake.EXCEPTION_COUNTS
    )


def intake_exception_detail(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the loads flagged as exceptions, each with its first matching reason and its rank within the day."""
    return intake.with_exception_rank(
        intake.exceptions(_read_intake_facts(spark, input_dir, output_dir))
    )


def grower_quality_scorecard(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate weight, value and quality by grower and month, ranked by loads flagged as exceptions."""
    return intake.build_grower_scorecard(
        _read_intake_facts(spark, input_dir, output_dir)
    )


def _read_intake_facts(
    spark: SparkSession, input_dir: str, output_dir: str | None
) -> DataFrame:
    return Warehouse(spark, input_dir, output_dir).read("intake_facts")
