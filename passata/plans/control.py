"""Control table jobs: compute load start times, advance watermarks and detect missed submissions."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passata.functions.utc import utc_text
from passata.operators import watermarks
from passata.operators.registry import FormSet
from passata.operators.run_events import FAILED, SUCCESS
from passata.operators.watermarks import DAY_OVERLAP, DEFAULT_OVERLAP, WATERMARK_COL
from passata.scratch import materialize
from passata.sources import details, pages
from passata.sources.warehouse import Warehouse


def load_start_times(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    overlap: timedelta = DEFAULT_OVERLAP,
) -> DataFrame:
    """Ensure every active process has a control row, and return each process's next load start time."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    control = warehouse.read("process_control")
    all_processes = watermarks.add_missing_processes(
        control, warehouse.read("form_registry")
    )
    warehouse.append(
        "process_control",
        all_processes.filter("control_row_created").select(control.columns),
    )
    return all_processes.select(
        "process_name",
        "control_row_created",
        F.col(WATERMARK_COL).alias("watermark"),
        utc_text(watermarks.compute_load_start(WATERMARK_COL, overlap)).alias(
            "created_after"
        ),
        "active_forms",
    )


def form_high_water_marks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    lookback: timedelta = DAY_OVERLAP,
) -> DataFrame:
    """Return the latest staged creation time per form and overall, with each form's load start time."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    staged = warehouse.read("staged_submissions")
    return (
        watermarks.compute_form_starts(
            staged, warehouse.read("form_registry"), lookback
        )
        .filter(F.col("form_id").isNotNull())
        .withColumn(
            "global_high_water_mark", staged.agg(F.max("created_at_utc")).scalar()
        )
    )


def watermark_advance(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    overlap: timedelta = DEFAULT_OVERLAP,
) -> DataFrame:
    """Advance each process's watermark to the latest creation time in its batch, without loading the batch.

    This is the last step of a load, for batches that were merged by the single-step staging jobs.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    control = warehouse.read("process_control")
    starts, active_pages = _read_starts_and_pages(warehouse, overlap)
    high_watermarks = watermarks.compute_batch_high_watermarks(
        pages.extract_matching_entries(active_pages),
        details.get_current_details(warehouse.read("submission_details")),
        starts,
    )
    max_created_at = F.greatest("list_max", "detail_max")
    batch_size = F.zeroifnull("batch_size")
    has_forms = F.col("active_forms") > 0
    outcomes = materialize(
        watermarks.add_missing_processes(control, warehouse.read("form_registry"))
        .join(high_watermarks, "process_name", "left")
        .select(
            "process_name",
            F.col(WATERMARK_COL).alias("old_watermark"),
            "list_max",
            "detail_max",
            F.coalesce(max_created_at, WATERMARK_COL).alias("new_watermark"),
            F.when(has_forms, SUCCESS).otherwise(FAILED).alias("status"),
            F.when(has_forms, F.format_string("%d submissions", batch_size))
            .otherwise("No active form")
            .alias("message"),
            F.when(batch_size > 0, max_created_at).alias("advance_to"),
        )
    )
    warehouse.append("process_control", watermarks.record_outcomes(control, outcomes))
    return outcomes.drop("message", "advance_to").withColumnRenamed(
        "status", "last_status"
    )


def late_submission_gaps(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    overlap: timedelta = DEFAULT_OVERLAP,
) -> DataFrame:
    """Return late-arriving submissions that fall outside the overlap window and need a backfill."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    starts, active_pages = _read_starts_and_pages(warehouse, overlap)
    return watermarks.find_late_submissions(
        pages.extract_matching_entries(active_pages),
        starts,
        warehouse.read("staged_submissions"),
    )


def overlap_coverage(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    candidate_hours: Sequence[int] = (0, 1, 6, 24, 72, 168),
) -> DataFrame:
    """Compare candidate overlaps per process by late submissions captured and staged submissions reprocessed."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    starts, active_pages = _read_starts_and_pages(warehouse, DEFAULT_OVERLAP)
    staged = warehouse.read("staged_submissions")
    return watermarks.evaluate_overlaps(
        pages.extract_matching_entries(active_pages), starts, staged, candidate_hours
    )


def daily_catch_up_runs(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    overlap: timedelta = DEFAULT_OVERLAP,
) -> DataFrame:
    """Replay a backlog of pages as one run per day, and write each process's final watermark.

    Returns the number of submissions each run includes and misses. Like ``watermark_advance``, this job
    does not stage any data, so pass ``output_dir`` only after the backlog has been merged.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    starts, active_pages = _read_starts_and_pages(warehouse, overlap)
    daily_entries = materialize(
        watermarks.aggregate_daily_list_entries(
            pages.explode_page_entries(active_pages), starts
        )
    )
    runs = warehouse.replace(
        "catch_up_runs", watermarks.catch_up_runs(daily_entries, overlap)
    )
    included_count = F.sum("submissions_taken")
    outcomes = runs.groupBy("process_name").agg(
        F.lit(SUCCESS).alias("status"),
        F.format_string(
            "%d submissions in %d daily runs", included_count, F.count("*")
        ).alias("message"),
        F.when(included_count > 0, F.max_by("watermark_after", "run_date")).alias(
            "advance_to"
        ),
    )
    warehouse.append(
        "process_control",
        watermarks.record_outcomes(warehouse.read("process_control"), outcomes),
    )
    return runs


def _read_starts_and_pages(
    warehouse: Warehouse, overlap: timedelta
) -> tuple[DataFrame, DataFrame]:
    """Return the load start per process and active form, and the pages requested for those forms."""
    registry = warehouse.read("form_registry")
    active_pages = FormSet.of(registry.filter("is_active")).filter(
        warehouse.read("submission_pages"), "requested_form_id"
    )
    return (
        watermarks.compute_process_starts(
            warehouse.read("process_control"), registry, overlap
        ),
        active_pages,
    )
