"""Parse the outcome of nightly runs from their text logs."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passata.functions.parsing import parse_date
from passata.functions.text import SPACE, trim, trim_to_null
from passata.functions.utc import seconds_between, utc_month
from passata.operators.run_events import FAILED, SUCCESS

NOT_RUN = "NOT RUN"


class Step(NamedTuple):
    name: str
    start_marker: str
    success_marker: str


# The steps of the nightly run and the run-level markers that it writes to its log.
STEPS = (
    Step("intake", "Running Intake ETL", "ETL completed successfully"),
    Step("drum_fill", "Running Drum Fill ETL", "LOAD SUMMARY"),
    Step("shift_report", "Running Shift Report ETL", "ETL completed successfully"),
    Step("email", "Sending Daily Report", "Email sent successfully"),
)
START_TIME_MARKER = "START_TIME="
END_TIME_MARKER = "END_TIME="
COMPLETED_MARKER = "Completed successfully"
FAILED_MARKER = "FAILED"

_LOG_TIME_PATTERN = (
    rf"^(\d+/\d+/\d+){SPACE}++((?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d)(?:\.|\z)"
)


def filter_log_files(files: DataFrame) -> DataFrame:
    """Keep files whose path ends in ``.log`` (case-insensitive)."""
    return files.filter(F.col("file_path").rlike(r"(?i)\.log\z"))


def parse_run_statuses(files: DataFrame) -> DataFrame:
    """Return one status row per log file. If either timestamp is present but malformed, both are null."""
    return _parse_logs(files).drop("modified_at_utc")


def parse_step_sections(files: DataFrame) -> DataFrame:
    """Derive each step's status from both the full log and the step's own section.

    Two steps share a success marker, so in the full log one step's success can mask the other's
    failure. A section runs from the step's first start marker to the next start marker of any step.
    """
    text = F.col("log_text")
    start_pattern = "|".join(rf"\Q{step.start_marker}\E" for step in STEPS)

    def build_status_struct(step: Step) -> Column:
        text_after_marker = F.substr(
            text, F.instr(text, step.start_marker) + len(step.start_marker)
        )
        return F.struct(
            F.lit(step.name).alias("step_name"),
            _derive_step_status(
                step, F.split(text_after_marker, start_pattern, 2)[0]
            ).alias("section_status"),
            _derive_step_status(step, text).alias("file_status"),
        )

    steps = filter_log_files(files).select(
        "file_path", F.inline(F.array(*map(build_status_struct, STEPS)))
    )
    return steps.withColumn(
        "masked",
        (F.col("file_status") == SUCCESS) & (F.col("section_status") == FAILED),
    )


def count_monthly_outcomes(files: DataFrame) -> DataFrame:
    """Count log files by month and status, for each step and overall."""
    step_names = [*(step.name for step in STEPS), "overall"]
    statuses = _parse_logs(files).select(
        utc_month("modified_at_utc").alias("run_month"),
        *(F.col(f"{name}_status").alias(name) for name in step_names),
    )
    counts = (
        statuses.unpivot("run_month", step_names, "step_name", "step_status")
        .groupBy("run_month", "step_name", "step_status")
        .agg(F.count("*").alias("file_count"))
    )
    monthly_total = F.sum("file_count").over(
        Window.partitionBy("run_month", "step_name")
    )
    return counts.withColumn("share", F.col("file_count") / monthly_total)


def _parse_logs(files: DataFrame) -> DataFrame:
    text = F.col("log_text")
    started_at = F.col("run_started_at")
    completed_at = F.col("run_completed_at")
    start_line = F.col("start_line")
    end_line = F.col("end_line")
    times_valid = ((start_line == "") | started_at.isNotNull()) & (
        (end_line == "") | completed_at.isNotNull()
    )
    succeeded = (
        text.contains(COMPLETED_MARKER)
        & ~text.contains(FAILED_MARKER)
        & completed_at.isNotNull()
    )
    last_line = F.substring_index(F.substring_index(trim(text), "\n", -1), "\r", -1)
    return (
        filter_log_files(files)
        .withColumns(
            {
                "start_line": _extract_after_marker(START_TIME_MARKER),
                "end_line": _extract_after_marker(END_TIME_MARKER),
            }
        )
        .withColumns(
            {
                "run_started_at": _parse_log_time(start_line),
                "run_completed_at": _parse_log_time(end_line),
            }
        )
        .withColumns(
            {
                "run_started_at": F.when(times_valid, started_at),
                "run_completed_at": F.when(times_valid, completed_at),
            }
        )
        .select(
            "file_path",
            F.substring_index("file_path", "/", -1).alias("log_file_name"),
            started_at,
            completed_at,
            F.when(succeeded, SUCCESS).otherwise(FAILED).alias("overall_status"),
            *(
                _derive_step_status(step, text).alias(f"{step.name}_status")
                for step in STEPS
            ),
            F.round(seconds_between(started_at, completed_at) / 60, 2).alias(
                "total_runtime_minutes"
            ),
            trim_to_null(last_line).alias("last_message"),
            "modified_at_utc",
        )
    )


def _derive_step_status(step: Step, search_text: Column) -> Column:
    has_started = F.col("log_text").contains(step.start_marker)
    return (
        F.when(~has_started, NOT_RUN)
        .when(search_text.contains(step.success_marker), SUCCESS)
        .otherwise(FAILED)
    )


def _extract_after_marker(marker: str) -> Column:
    """Extract the rest of the line after the first marker followed by text, or an empty string if there is none."""
    return F.regexp_extract("log_text", rf"{marker}([^\r\n]+)", 1)


def _parse_log_time(line: Column) -> Column:
    """A time such as ``14/03/2026  4:05:01.23``, as UTC and without its fraction."""
    date_text, time_text = (
        F.regexp_extract(trim(line), _LOG_TIME_PATTERN, group) for group in (1, 2)
    )
    return F.concat(
        parse_date(date_text, ["d/m/Y"]).cast("string"),
        F.lit(" "),
        time_text,
        F.lit("Z"),
    ).try_cast("timestamp")
