"""Build fact rows from staged responses: delivered loads, shift reports and the fields of other forms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passata.functions import parsing
from passata.functions.text import is_blank, trim, trim_to_empty
from passata.operators import pivot
from passata.operators.dedupe import max_row_struct
from passata.operators.joins import semi_join, join_lookup
from passata.operators.pivot import Field, pivot_fields
from passata.operators.responses import TYPED_COLUMNS
from passata.scratch import materialize

# Mapping from intake form labels to output columns.
INTAKE_FIELDS = (
    Field("intake_date", "Intake Date", pivot.date(parsing.INTAKE_DATE_FORMATS)),
    Field("intake_time", "Intake Time", pivot.time),
    Field("load_number", "Load Number", pivot.text),
    Field("grower_name", "Grower Name", pivot.text),
    Field("farm_name", "Farm Name", pivot.text),
    Field("weighbridge_net_weight_kg", "Net Weight", pivot.number),
    Field("rotten_damaged_weight_kg", "Rotten Weight", pivot.number),
    Field("rotten_damaged_pct", "Rotten Percent", pivot.number),
    Field("good_quality_brix", "Brix", pivot.number),
    Field("good_quality_ph", "pH", pivot.number),
    Field("usd_total_value", "Total Value", pivot.number),
    Field("price_per_kg", "Unit Price", pivot.number),
)

# Shift report form labels: header fields, and amounts that are summed across repeat groups.
SHIFT_REPORT_FIELDS = (
    Field("report_date", "Report Date", pivot.date(parsing.SHIFT_DATE_FORMATS)),
    Field("shift_name", "Shift", pivot.text),
    Field("shift_supervisor", "Shift Supervisor", pivot.text),
    Field("start_time", "Start Time", pivot.time),
    Field("end_time", "End Time", pivot.time),
)
SHIFT_REPORT_AMOUNTS = {
    "fruit_processed": "Fruit Processed",
    "paste_produced": "Paste Produced",
    "broken_bins": "Broken Bins",
    "downtime_minutes": "Downtime Minutes",
}
STOP_REASON = "Stop Reason"

_STOP_FIELDS = (
    Field("stop_reason", STOP_REASON, pivot.text),
    Field("minutes", SHIFT_REPORT_AMOUNTS["downtime_minutes"], pivot.amount),
)
FIELD_KEY = ("submission_id", "multi_key", "label")

_ANSWER_ORDER = ("response_id", "value_text")
_FACT_HEADER = (
    "submission_id",
    "form_id",
    "submission_number",
    "submission_name",
    "created_at_utc",
)
_MINUTES_PER_DAY = 1440


def intake_facts(headers: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per delivered load, including loads with no answered fields."""
    intake_responses = responses.filter(
        is_blank("multi_key")
        & trim("label").isin(pivot.get_field_labels(INTAKE_FIELDS))
    )
    matched_responses = semi_join(
        intake_responses, headers, "submission_id", unique=True
    )
    pivoted = pivot_fields(
        matched_responses, ["submission_id"], INTAKE_FIELDS, _ANSWER_ORDER
    )
    return headers.select(*_FACT_HEADER).join(pivoted, "submission_id", "left")


def shift_reports(responses: DataFrame) -> DataFrame:
    """Return one row per submission that answers at least one shift report field.

    An amount is null if it has no parseable answer. ``shift_minutes`` is the duration from start
    to end time, including for shifts that cross midnight.
    """
    label, answer = F.col("label"), F.col("answer")
    totals = (
        F.sum(F.when(label == amount_label, F.col("amount"))).cast("double").alias(name)
        for name, amount_label in SHIFT_REPORT_AMOUNTS.items()
    )
    reports = (
        _get_latest_answers(responses)
        .filter(
            label.isin(
                *pivot.get_field_labels(SHIFT_REPORT_FIELDS),
                *SHIFT_REPORT_AMOUNTS.values()
            )
        )
        .withColumns(
            {
                "amount": pivot.amount(answer),
                "answer": F.when(F.col("multi_key") == "", answer),
            }
        )
        .groupBy("submission_id")
        .agg(*pivot.winning_answers(SHIFT_REPORT_FIELDS), *totals)
        .select(
            "submission_id", *pivot.readings(SHIFT_REPORT_FIELDS), *SHIFT_REPORT_AMOUNTS
        )
    )
    duration = _minute_of_day("end_time") - _minute_of_day("start_time")
    return reports.withColumn(
        "shift_minutes", F.pmod(duration, F.lit(_MINUTES_PER_DAY))
    )


def shift_facts(headers: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per shift report header, including reports with no answered fields."""
    reports = headers.select(*_FACT_HEADER).join(
        shift_reports(responses), "submission_id", "left"
    )
    return reports.fillna(0, list(SHIFT_REPORT_AMOUNTS))


def aggregate_daily_shift_totals(reports: DataFrame) -> DataFrame:
    """Count shift reports and sum their amounts by day, excluding reports without a date."""
    return (
        reports.filter(F.col("report_date").isNotNull())
        .groupBy("report_date")
        .agg(
            F.count("*").alias("shift_reports"),
            *(F.sum(name).alias(name) for name in SHIFT_REPORT_AMOUNTS)
        )
        .fillna(0, list(SHIFT_REPORT_AMOUNTS))
    )


def aggregate_monthly_downtime(responses: DataFrame) -> DataFrame:
    """Aggregate stops in dated shift reports by month and lowercased reason, with their share of monthly downtime.

    A stop is a repeat group, or a report's ungrouped fields, with a positive number of minutes.
    """
    normalized_responses = responses.withColumn("multi_key", trim_to_empty("multi_key"))
    stops = pivot_fields(
        normalized_responses,
        ["submission_id", "multi_key"],
        _STOP_FIELDS,
        _ANSWER_ORDER,
    )
    report_months = shift_reports(responses).select(
        "submission_id", F.trunc("report_date", "month").alias("report_month")
    )
    downtime_by_reason = materialize(
        join_lookup(
            stops.filter(F.col("minutes") > 0),
            report_months.dropna(),
            ["submission_id"],
            "inner",
        )
        .groupBy(
            "report_month",
            F.coalesce(F.lower("stop_reason"), F.lit("unknown")).alias("stop_reason"),
        )
        .agg(
            F.count("*").alias("stops"),
            F.sum("minutes").cast("double").alias("downtime_minutes"),
            F.max("minutes").cast("double").alias("longest_stop_minutes"),
        )
    )
    monthly_totals = downtime_by_reason.groupBy("report_month").agg(
        F.sum("downtime_minutes").alias("total")
    )
    share = (F.col("downtime_minutes") / F.col("total")).alias("share")
    return join_lookup(downtime_by_reason, monthly_totals, ["report_month"]).select(
        *downtime_by_reason.columns, share
    )


def field_facts(headers: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per submission, repeat group and label, for forms without a dedicated schema."""
    answers = _get_latest_answers(responses, "field_type", *TYPED_COLUMNS)
    return join_lookup(
        answers, headers.select(*_FACT_HEADER), ["submission_id"], "inner"
    ).select(*_FACT_HEADER, "multi_key", "label", "answer.*")


def _get_latest_answers(responses: DataFrame, *columns: str) -> DataFrame:
    return responses.groupBy(
        "submission_id",
        trim_to_empty("multi_key").alias("multi_key"),
        trim_to_empty("label").alias("label"),
    ).agg(max_row_struct(_ANSWER_ORDER, columns).alias("answer"))


def _minute_of_day(time_col: str) -> Column:
    hours, minutes, seconds = (
        F.substring(time_col, start, 2).cast("int") for start in (1, 4, 7)
    )
    return hours * 60 + minutes + seconds / 60
