"""Compute start times for incremental loads and advance their watermarks.

A process's *watermark* is the latest creation time it has loaded. The next load starts at the watermark
minus an overlap to capture late-arriving submissions. Upserts make reprocessing the overlap idempotent.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passata.functions.text import truncate_message
from passata.functions.utc import (
    timestamp_literal,
    seconds_between,
    subtract_overlap,
    utc_date,
)
from passata.operators import submissions
from passata.operators.dedupe import max_row_struct
from passata.operators.joins import anti_join, join_lookup
from passata.operators.registry import get_active_process_forms
from passata.sources.pages import LIST_ENTRY_ORDER

DEFAULT_START = datetime(2025, 1, 1, tzinfo=UTC)
DEFAULT_OVERLAP = timedelta(hours=6)
DAY_OVERLAP = timedelta(hours=24)
MAX_CONTROL_MESSAGE_LENGTH = 1000

WATERMARK_COL = "last_created_after_utc"


@dataclass(frozen=True)
class IncrementalPolicy:
    """Lookback and watermark advancement settings for an incremental load."""

    overlap: timedelta = DEFAULT_OVERLAP
    # Hold the watermark at the oldest submission whose detail failed, so the next load retries it.
    # A detail that never arrives blocks the watermark indefinitely; run one load without this option to skip it.
    hold_for_retries: bool = False


DEFAULT_INCREMENTAL_POLICY = IncrementalPolicy()


def compute_load_start(watermark: Column | str, overlap: timedelta) -> Column:
    """Return the exclusive lower bound on creation time for a load."""
    return F.coalesce(
        subtract_overlap(watermark, overlap), timestamp_literal(DEFAULT_START)
    )


def add_missing_processes(control: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the control table with an empty row for each active process missing from it.

    Adds the ``control_row_created`` flag and the ``active_forms`` count.
    """
    form_counts = (
        get_active_process_forms(registry)
        .groupBy("process_name")
        .agg(F.count("*").alias("active_forms"))
    )
    return control.join(form_counts, "process_name", "full").withColumns(
        {
            "control_row_created": F.col("updated_at_utc").isNull(),
            "updated_at_utc": F.coalesce("updated_at_utc", F.current_timestamp()),
            "active_forms": F.zeroifnull("active_forms"),
        }
    )


def record_outcomes(control: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Build a new control row for each process in ``outcomes`` (process_name, status, message, advance_to).

    The watermark and last success time are updated only where ``advance_to`` is not null, so an
    empty or failed run leaves both unchanged.
    """
    now = F.current_timestamp()
    advance_to = F.col("advance_to")
    # Union and aggregate, because Spark plans an outer join as a nested loop when process_name is a literal.
    unioned = control.unionByName(outcomes, allowMissingColumns=True)
    merged = unioned.groupBy("process_name").agg(
        *(F.max(name).alias(name) for name in unioned.columns[1:])
    )
    return merged.filter(F.col("status").isNotNull()).select(
        "process_name",
        F.nvl2(advance_to, now, "last_successful_run_utc").alias(
            "last_successful_run_utc"
        ),
        F.coalesce(advance_to, WATERMARK_COL).alias(WATERMARK_COL),
        F.col("status").alias("last_status"),
        truncate_message("message", MAX_CONTROL_MESSAGE_LENGTH).alias("last_message"),
        # Guard against clock skew: the new row must have a later timestamp than the previous one.
        F.greatest(now, F.col("updated_at_utc") + timedelta(microseconds=1)).alias(
            "updated_at_utc"
        ),
    )


def compute_process_starts(
    control: DataFrame, registry: DataFrame, overlap: timedelta
) -> DataFrame:
    """Return one row per process and active form, with the process's ``watermark`` and ``created_after``."""
    watermarks = control.select("process_name", F.col(WATERMARK_COL).alias("watermark"))
    forms = get_active_process_forms(registry).join(watermarks, "process_name", "left")
    return forms.withColumn("created_after", compute_load_start("watermark", overlap))


def compute_form_starts(
    staged: DataFrame, forms: DataFrame, lookback: timedelta
) -> DataFrame:
    """Return the high-water mark and load start of each form in either input. Null means a full load."""
    unioned = staged.unionByName(forms.select("form_id"), allowMissingColumns=True)
    return (
        unioned.groupBy("form_id")
        .agg(
            F.count("submission_id").alias("submission_count"),
            F.max("created_at_utc").alias("high_water_mark"),
        )
        .withColumn("created_after", subtract_overlap("high_water_mark", lookback))
    )


def compute_batch_high_watermarks(
    matching_entries: DataFrame, details: DataFrame, starts: DataFrame
) -> DataFrame:
    """Return the latest creation times in each process's batch, from both list entries and details."""
    batch = (
        join_lookup(matching_entries, starts, ["form_id"], "inner")
        .filter(F.col("created_at_utc") > F.col("created_after"))
        .groupBy("process_name", "submission_id")
        .agg(F.max("created_at_utc").alias("listed_at"))
    )
    return (
        batch.join(
            details.select("submission_id", "created_at_utc"), "submission_id", "left"
        )
        .groupBy("process_name")
        .agg(
            F.max("listed_at").alias("list_max"),
            F.max("created_at_utc").alias("detail_max"),
            F.count("submission_id").alias("batch_size"),
        )
    )


def find_late_submissions(
    matching_entries: DataFrame, starts: DataFrame, staged: DataFrame
) -> DataFrame:
    """Return unstaged submissions whose latest listed creation time is at or before their process's load start."""
    valid_entries = submissions.drop_null_creation_times(
        submissions.filter_valid_ids(matching_entries)
    )
    missed = (
        join_lookup(valid_entries, starts, ["form_id"], "inner")
        .groupBy("submission_id", "process_name", "created_after")
        .agg(
            max_row_struct(LIST_ENTRY_ORDER, ["form_id", "created_at_utc"]).alias(
                "last"
            ),
            F.min("fetched_at_utc").alias("first_seen_at"),
            F.max("created_at_utc").alias("latest"),
        )
        .filter(F.col("latest") <= F.col("created_after"))
    )
    return anti_join(missed, staged, "submission_id").select(
        "process_name",
        "submission_id",
        "last.form_id",
        "last.created_at_utc",
        "first_seen_at",
        (seconds_between("last.created_at_utc", "created_after") / 3600).alias(
            "hours_before_start"
        ),
    )


def evaluate_overlaps(
    matching_entries: DataFrame,
    starts: DataFrame,
    staged: DataFrame,
    hours: Sequence[int],
) -> DataFrame:
    """Count the submissions the next load would ingest, miss or reprocess, per process and candidate overlap."""
    valid_entries = submissions.drop_null_creation_times(
        submissions.filter_valid_ids(matching_entries)
    )
    listed_submissions = (
        join_lookup(valid_entries, starts, ["form_id"], "inner")
        .groupBy("submission_id", "process_name", "watermark")
        .agg(F.max("created_at_utc").alias("latest"))
        .join(
            staged.select("submission_id", F.lit(True).alias("is_staged")),
            "submission_id",
            "left",
        )
    )

    def evaluate_candidate(overlap_hours: int) -> Column:
        is_after_start = F.col("latest") > compute_load_start(
            "watermark", timedelta(hours=overlap_hours)
        )
        return F.struct(
            F.lit(overlap_hours).alias("overlap_hours"),
            is_after_start.alias("is_taken"),
        )

    is_included = F.col("is_taken")
    is_new = F.col("is_staged").isNull()
    return (
        listed_submissions.select(
            "*", F.inline(F.array(*map(evaluate_candidate, sorted(set(hours)))))
        )
        .groupBy("process_name", "overlap_hours")
        .agg(
            F.count_if(is_new & is_included).alias("new_taken"),
            F.count_if(is_new & ~is_included).alias("new_missed"),
            F.count_if(~is_new & is_included).alias("staged_read_again"),
        )
    )


def aggregate_daily_list_entries(entries: DataFrame, starts: DataFrame) -> DataFrame:
    """Return the latest listed creation time per process, fetch date and submission.

    Entries that no run could load are grouped under a null id, so their dates remain in the result.
    """
    is_loadable = (
        F.col("is_matching")
        & (F.col("submission_id") != 0)
        & F.col("created_at_utc").isNotNull()
    )
    dated_entries = entries.select(
        F.col("requested_form_id").alias("form_id"),
        utc_date("fetched_at_utc").alias("run_date"),
        *(
            F.when(is_loadable, F.col(name)).alias(name)
            for name in ("submission_id", "created_at_utc")
        ),
    )
    return (
        join_lookup(dated_entries, starts, ["form_id"], "inner")
        .groupBy("process_name", "watermark", "run_date", "submission_id")
        .agg(F.max("created_at_utc").alias("latest"))
    )


def catch_up_runs(daily_entries: DataFrame, overlap: timedelta) -> DataFrame:
    """Simulate one run per process and date in the output of :func:`aggregate_daily_list_entries`.

    Each run starts from the previous run's watermark and either sets it to that day's latest creation
    time or leaves it unchanged. The fold therefore needs only one value per day, so the collected array
    is bounded by the number of days rather than the number of submissions.
    """

    def append_run(acc: Column, day: Column) -> Column:
        old_watermark = F.coalesce(
            F.try_element_at(acc, F.lit(-1))["watermark_after"], "watermark"
        )
        start = compute_load_start(old_watermark, overlap)
        new_watermark = F.when(day["latest"] > start, day["latest"]).otherwise(
            old_watermark
        )
        run = F.struct(
            day["run_date"].alias("run_date"),
            start.alias("created_after"),
            new_watermark.alias("watermark_after"),
        )
        return F.array_append(acc, run)

    empty_runs = F.array().cast(
        "array<struct<run_date: date, created_after: timestamp, watermark_after: timestamp>>"
    )
    runs = (
        daily_entries.groupBy("process_name", "watermark", "run_date")
        .agg(F.max("latest").alias("latest"))
        .groupBy("process_name", "watermark")
        .agg(F.sort_array(F.collect_list(F.struct("run_date", "latest"))).alias("days"))
        .select("process_name", F.inline(F.aggregate("days", empty_runs, append_run)))
    )
    is_included = F.col("latest") > F.col("created_after")
    return (
        join_lookup(daily_entries, runs, ["process_name", "run_date"], "inner")
        .groupBy(*runs.columns)
        .agg(
            F.count_if(is_included).alias("submissions_taken"),
            F.count_if(~is_included).alias("submissions_missed"),
        )
        .select(
            "process_name",
            "run_date",
            "created_after",
            "submissions_taken",
            "submissions_missed",
            "watermark_after",
        )
    )
