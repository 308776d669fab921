"""Aggregate the append-only run event log into the state of each run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passata.functions.text import truncate_message
from passata.functions.utc import seconds_between, utc_month
from passata.operators.dedupe import max_row_struct
from passata.operators.joins import join_lookup
from passata.sources.schemas import RUN_COUNTERS

RUNNING = "RUNNING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"
MAX_ERROR_MESSAGE_LENGTH = 4000

_EVENT_ORDER = ("event_at_utc", "event_id")
_ROW_COUNTERS = (
    "submissions_inserted",
    "submissions_updated",
    "responses_inserted",
    "responses_updated",
)


def compute_run_states(events: DataFrame) -> DataFrame:
    """Return one row per run. All values but process name and start time come from its latest terminal event."""
    return _aggregate_by_run(events).select(
        "run_id",
        "last.process_name",
        "started_at_utc",
        F.col("finish.event_at_utc").alias("ended_at_utc"),
        F.coalesce("finish.status", F.lit(RUNNING)).alias("status"),
        *(f"finish.{counter}" for counter in RUN_COUNTERS),
        "finish.error_message",
    )


def aggregate_monthly_health(events: DataFrame) -> DataFrame:
    """Aggregate run counts, outcomes, runtime and loaded rows by the process and month of each run's first event."""
    status = F.col("finish.status")
    return (
        _aggregate_by_run(events.withColumn("error_message", F.lit("")))
        .groupBy(
            "first.process_name", utc_month("first.event_at_utc").alias("run_month")
        )
        .agg(
            F.count("*").alias("runs"),
            F.count_if(status == SUCCESS).alias("succeeded"),
            F.count_if(status == FAILED).alias("failed"),
            F.count_if(status.isNull()).alias("unfinished"),
            F.avg(seconds_between("started_at_utc", "finish.event_at_utc")).alias(
                "avg_runtime_seconds"
            ),
            *(
                F.sum(F.zeroifnull(f"finish.{counter}")).alias(counter)
                for counter in _ROW_COUNTERS
            ),
        )
    )


def extract_run_progress(events: DataFrame) -> DataFrame:
    """Map each event to the partial state used to determine whether its run is still open."""
    status = F.col("status")
    return events.select(
        "run_id",
        F.struct(*_EVENT_ORDER, "process_name").alias("first_event"),
        (status != RUNNING).alias("finished"),
    )


def aggregate_run_progress(progress: DataFrame) -> DataFrame:
    """Merge progress into one row per run. Idempotent and order-independent, so late or duplicate events are safe."""
    return progress.groupBy("run_id").agg(
        F.min("first_event").alias("first_event"),
        F.bool_or("finished").alias("finished"),
    )


def extract_successes(events: DataFrame) -> DataFrame:
    """Return the process name and timestamp of each success event."""
    success_events = events.filter(F.col("status") == SUCCESS)
    return success_events.select(
        "process_name", F.col("event_at_utc").alias("succeeded_at_utc")
    )


def get_latest_successes(successes: DataFrame) -> DataFrame:
    """Return the latest success per process from the output of :func:`extract_successes`."""
    return successes.groupBy("process_name").agg(
        F.max("succeeded_at_utc").alias("succeeded_at_utc")
    )


def open_runs(progress: DataFrame, successes: DataFrame) -> DataFrame:
    """Return unfinished runs, flagged ``superseded`` if their process succeeded after they started."""
    unfinished_runs = progress.filter(~F.col("finished")).select(
        "run_id",
        "first_event.process_name",
        F.col("first_event.event_at_utc").alias("started_at_utc"),
    )
    is_superseded = F.coalesce(
        F.col("succeeded_at_utc") > F.col("started_at_utc"), F.lit(False)
    )
    return join_lookup(unfinished_runs, successes, ["process_name"]).select(
        *unfinished_runs.columns, is_superseded.alias("superseded")
    )


def _aggregate_by_run(events: DataFrame) -> DataFrame:
    is_start = F.col("status") == RUNNING
    return (
        events.withColumn(
            "error_message", truncate_message("error_message", MAX_ERROR_MESSAGE_LENGTH)
        )
        .groupBy("run_id")
        .agg(
            F.min(F.struct(*_EVENT_ORDER, "process_name")).alias("first"),
            max_row_struct(_EVENT_ORDER, ["process_name"]).alias("last"),
            F.min(F.when(is_start, F.col("event_at_utc"))).alias("started_at_utc"),
            max_row_struct(
                _EVENT_ORDER,
                ["status", *RUN_COUNTERS, "error_message"],
                where=~is_start,
            ).alias("finish"),
        )
    )
