"""Daily totals and metrics for the plant's productivity, efficiency and throughput.

A rate includes only the reports, shifts or forms that have both its numerator and denominator. Otherwise
a shift without times would add fruit but no hours, and one without a roster would add paste but no labour.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passata.functions.text import is_blank, trim_to_null
from passata.operators.kpis import Metric

PLANT_METRICS = (
    Metric("Throughput", "Shifts Reported", "shifts_reported", "shifts"),
    Metric("Throughput", "Fruit Processed", "fruit_processed", "fruit"),
    Metric("Throughput", "Running Hours", "running_hours", "running_minutes", per="60"),
    Metric(
        "Throughput",
        "Throughput",
        "fruit_per_running_hour",
        "60 * timed_fruit",
        per="minutes_with_fruit",
    ),
    Metric("Efficiency", "Downtime", "downtime_minutes", "downtime"),
    Metric(
        "Efficiency",
        "Line Efficiency",
        "pct_running",
        "100 * running_minutes",
        per="shift_minutes",
    ),
    Metric(
        "Efficiency",
        "Yield Ratio",
        "paste_per_fruit",
        "paste_with_fruit",
        per="fruit_with_paste",
    ),
    Metric("Efficiency", "Broken Bins", "broken_bins", "bins"),
    Metric("Productivity", "Hours Worked", "hours_worked", "hours"),
    Metric(
        "Productivity",
        "Labour Productivity",
        "paste_per_hour_worked",
        "rostered_paste",
        per="hours_with_paste",
    ),
    Metric("Productivity", "Filler Shifts", "filler_shifts", "fillers"),
    Metric(
        "Productivity",
        "Paste per Filler Shift",
        "paste_per_filler",
        "crewed_paste",
        per="fillers_with_paste",
    ),
    Metric(
        "Productivity",
        "Drums per Filler Shift",
        "drums_per_filler",
        "crewed_drums",
        per="fillers",
    ),
)


def aggregate_daily_shifts(reports: DataFrame) -> DataFrame:
    """Aggregate shift reports by day. Running time is shift duration minus downtime, floored at 0."""
    shift_minutes = F.col("shift_minutes")
    fruit = F.col("fruit_processed")
    paste = F.col("paste_produced")
    running_minutes = F.when(
        shift_minutes > 0,
        F.greatest(shift_minutes - F.greatest("downtime_minutes", F.lit(0)), F.lit(0)),
    )
    return reports.groupBy(F.col("report_date").alias("day")).agg(
        F.count("*").alias("shifts"),
        F.sum(fruit).alias("fruit"),
        F.sum("broken_bins").alias("bins"),
        F.sum("downtime_minutes").alias("downtime"),
        F.sum(shift_minutes).alias("shift_minutes"),
        F.sum(running_minutes).alias("running_minutes"),
        *_sum_non_null_pairs(timed_fruit=fruit, minutes_with_fruit=running_minutes),
        *_sum_non_null_pairs(paste_with_fruit=paste, fruit_with_paste=fruit),
    )


def aggregate_daily_labour(reports: DataFrame, roster: DataFrame) -> DataFrame:
    """Aggregate hours worked and reported paste by day, joining on date and trimmed, lowercased shift name."""
    shift_key = F.lower(trim_to_null("shift_name")).alias("shift")
    paste_by_shift = reports.groupBy(F.col("report_date").alias("day"), shift_key).agg(
        F.sum("paste_produced").alias("paste")
    )
    roster_entries = roster.filter(F.col("hours_worked") > 0).dropDuplicates(
        ["roster_id"]
    )
    hours_by_shift = roster_entries.groupBy(
        F.col("work_date").alias("day"), shift_key
    ).agg(F.sum("hours_worked").alias("hours"))
    paired_sums = _sum_non_null_pairs(
        rostered_paste=F.col("paste"), hours_with_paste=F.col("hours")
    )
    return (
        hours_by_shift.join(paste_by_shift, ["day", "shift"], "left")
        .groupBy("day")
        .agg(F.sum("hours").alias("hours"), *paired_sums)
    )


def aggregate_daily_crews(drums: DataFrame) -> DataFrame:
    """Aggregate drum forms by day, keeping only those with a name in the comma-separated ``drum_fillers``."""
    crew_size = F.size(
        F.filter(F.split("drum_fillers", ","), lambda name: ~is_blank(name))
    )
    return (
        drums.filter(crew_size > 0)
        .groupBy(F.col("start_date").alias("day"), "submission_id")
        .agg(
            F.max(crew_size).alias("fillers"),
            F.count("*").alias("drums"),
            F.sum("content_weight").alias("paste"),
        )
        .groupBy("day")
        .agg(
            F.sum("fillers").alias("fillers"),
            F.sum("drums").alias("crewed_drums"),
            *_sum_non_null_pairs(
                crewed_paste=F.col("paste"), fillers_with_paste=F.col("fillers")
            ),
        )
    )


def _sum_non_null_pairs(**columns: Column) -> list[Column]:
    """Sum each of two columns over the rows where both are non-null."""
    first, second = columns.values()
    return [
        F.sum(F.when(first.isNotNull() & second.isNotNull(), column)).alias(name)
        for name, column in columns.items()
    ]
