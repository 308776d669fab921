"""Streaming jobs that monitor the nightly run, the loaders and the collector."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passata.operators import run_events, run_logs
from passata.operators.joins import semi_join, prune_to_batch_keys
from passata.plans.monitoring import STATUS_TABLE
from passata.sinks.upserts import insert_missing, upsert_into
from passata.sources import details
from passata.sources.warehouse import Warehouse
from passata.streaming.runner import (
    DEFAULT_STREAM_SETTINGS,
    StreamSettings,
    StreamRunner,
)


def stream_run_status(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: StreamSettings = DEFAULT_STREAM_SETTINGS
) -> DataFrame:
    """Append one row to ``run_status`` for each new log file, so no run is missed between checks."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    runner = StreamRunner(warehouse, "run_status", pace)
    statuses = run_logs.parse_run_statuses(runner.read("run_log_files"))

    def process_batch(batch: DataFrame) -> None:
        insert_missing(warehouse, STATUS_TABLE, runner.settle(batch), ["file_path"])

    runner.run(statuses, process_batch)
    return warehouse.read(STATUS_TABLE, like=statuses)


def stream_open_runs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: StreamSettings = DEFAULT_STREAM_SETTINGS
) -> DataFrame:
    """Stream run events from the input and the loaders, and return the runs that started but never finished.

    ``run_progress`` also retains finished runs, so a late-arriving start event cannot reopen one.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    runner = StreamRunner(warehouse, "open_runs", pace)
    events = runner.read("run_events").select(
        "event_id", "run_id", "process_name", "event_at_utc", "status"
    )

    def read_progress() -> DataFrame:
        return warehouse.read(
            "run_progress", like=run_events.extract_run_progress(events)
        )

    def read_successes() -> DataFrame:
        return warehouse.read(
            "process_successes", like=run_events.extract_successes(events)
        )

    def process_batch(batch: DataFrame) -> None:
        new_events = runner.settle(batch)
        existing_progress = semi_join(
            prune_to_batch_keys(read_progress(), new_events, "run_id"),
            new_events,
            "run_id",
        )
        runs = run_events.extract_run_progress(new_events).unionByName(
            existing_progress
        )
        successes = run_events.extract_successes(new_events).unionByName(
            read_successes()
        )
        warehouse.publish_together(
            lambda: upsert_into(
                warehouse,
                "run_progress",
                run_events.aggregate_run_progress(runs),
                ["run_id"],
                new_events,
            ),
            lambda: warehouse.replace(
                "process_successes", run_events.get_latest_successes(successes)
            ),
        )

    runner.run(events, process_batch)
    return run_events.open_runs(read_progress(), read_successes())


def stream_fetch_failures(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: StreamSettings = DEFAULT_STREAM_SETTINGS
) -> DataFrame:
    """Update ``hourly_fetch_failures``, so an outage is visible while it is still within the overlap window.

    Fetches are bucketed by event-time hour, however late they arrive. ``counted_fetches`` tracks
    processed fetch IDs, so a redelivered fetch is counted only once.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    runner = StreamRunner(warehouse, "fetch_failures", pace)
    reason = F.col("reason")
    is_usable = F.col("is_usable")
    epoch_seconds = F.unix_seconds("fetched_at_utc")
    hour_start = F.timestamp_seconds(
        epoch_seconds - F.pmod(epoch_seconds, F.lit(3600))
    ).alias("hour_start")
    validated = details.with_failure_reason(
        details.parse_fetches(runner.read("submission_details"))
    )
    stream = validated.select("fetch_id", hour_start, reason, is_usable)

    def count_by_hour(fetches: DataFrame) -> DataFrame:
        return fetches.groupBy("hour_start").agg(
            F.count("*").alias("fetches"),
            F.count_if(reason == "http_error").alias("http_errors"),
            F.count_if((reason != "http_error") & ~is_usable).alias("unusable_bodies"),
            F.count_if(reason.isNotNull() & is_usable).alias("unsound_details"),
        )

    def read_hourly_counts() -> DataFrame:
        return warehouse.read("hourly_fetch_failures", like=count_by_hour(stream))

    def process_batch(batch: DataFrame) -> None:
        deduplicated = runner.settle(details.deduplicate_fetches(batch))
        with warehouse.atomically():
            new_counts = count_by_hour(
                insert_missing(warehouse, "counted_fetches", deduplicated, ["fetch_id"])
            )
            combined = new_counts.unionByName(
                semi_join(read_hourly_counts(), new_counts, "hour_start", unique=True)
            )
            totals = combined.groupBy("hour_start").agg(
                *(F.sum(name).alias(name) for name in new_counts.columns[1:])
            )
            upsert_into(
                warehouse,
                "hourly_fetch_failures",
                runner.settle(totals),
                ["hour_start"],
            )

    runner.run(stream, process_batch)
    return read_hourly_counts()
