"""Loaders that upsert landed headers and responses into staging.

They differ only in how they select their batch; :mod:`passata.plans.merge_batch` does the rest.
Loaders that derive their watermark from the latest staged header commit all their tables atomically,
because committing the headers alone would advance the watermark past responses that were never loaded.
"""

import contextlib
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passata.functions.utc import collected_instant, timestamp_literal, subtract_overlap
from passata.operators import audits, paging, run_events, submissions, watermarks
from passata.operators.joins import join_lookup
from passata.operators.merge import ACTION_COL, INSERT, UPDATE
from passata.operators.registry import INTAKE_PROCESS, SHIFT_PROCESS, FormSet
from passata.operators.responses import PER_FORM_RULES, SHIFT_RULES
from passata.operators.watermarks import (
    DAY_OVERLAP,
    DEFAULT_INCREMENTAL_POLICY,
    DEFAULT_START,
    DEFAULT_OVERLAP,
    IncrementalPolicy,
)
from passata.plans.fact_tables import (
    PostLoadHook,
    rebuild_intake_facts,
    refresh_all_facts,
)
from passata.plans.forms import resolve_forms, require_active_forms
from passata.plans.listings import (
    PageFilter,
    make_created_after_filter,
    read_listings,
    include_later_pages,
)
from passata.plans.merge_batch import Load, MergeSettings, merge_batch
from passata.scratch import materialize
from passata.sinks.bookkeeping import ProcessControl, RunTracker, recording
from passata.sources.schemas import HEADER_COLUMNS, RUN_COUNTERS
from passata.sources.warehouse import Warehouse

BACKFILL_END = datetime(2025, 7, 1, 23, 59, 59, tzinfo=UTC)

INTAKE_SETTINGS = MergeSettings()
SHIFT_SETTINGS = MergeSettings(SHIFT_RULES, audits.SHIFT_LIMITS)


def load_from_watermark(
    warehouse: Warehouse,
    process: str,
    settings: MergeSettings,
    policy: IncrementalPolicy = DEFAULT_INCREMENTAL_POLICY,
) -> Load:
    """Incrementally load submissions for a process's active forms, then advance its watermark."""
    run = RunTracker(warehouse, process)
    control = ProcessControl(warehouse, process, policy.overlap)
    with recording(warehouse, run, control):
        forms = require_active_forms(warehouse, process)
        start = timestamp_literal(control.start)
        list_entries = _read_list_entries(
            warehouse,
            run,
            forms,
            paging.UNTIL_NO_MATCH,
            make_created_after_filter(start),
        )
        new_entries = list_entries.filter(
            F.col("is_matching") & (F.col("created_at_utc") > start)
        )
        load = merge_batch(warehouse, run, new_entries, settings)
        summary = "{submissions_after_filter} submissions, {responses_fetched} responses".format(
            **run.counters
        )
        control.finish(
            "; ".join([summary, *run.warnings]),
            load.latest_created_at,
            load.earliest_without_detail() if policy.hold_for_retries else None,
        )
    return replace(load, watermark=control.watermark_after)


def intake_incremental_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    process: str = INTAKE_PROCESS,
    overlap: timedelta = DEFAULT_OVERLAP,
    hold_for_retries: bool = False,
    post_load: PostLoadHook | None = None,
) -> DataFrame:
    """Load new intake submissions and return each with its merge action and the new watermark."""
    settings = replace(INTAKE_SETTINGS, post_load=post_load)
    policy = IncrementalPolicy(overlap, hold_for_retries)
    load = load_from_watermark(
        Warehouse(spark, input_dir, output_dir), process, settings, policy
    )
    response_counts = load.responses.changes.groupBy("submission_id").agg(
        F.count_if(F.col(ACTION_COL) == INSERT).alias("responses_inserted"),
        F.count_if(F.col(ACTION_COL) == UPDATE).alias("responses_updated"),
    )
    return (
        load.headers.changes.select(*HEADER_COLUMNS, ACTION_COL)
        .join(response_counts, "submission_id", "left")
        .fillna(0, ["responses_inserted", "responses_updated"])
        .withColumn("new_watermark", timestamp_literal(load.watermark))
    )


def shift_report_incremental_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    process: str = SHIFT_PROCESS,
    overlap: timedelta = DEFAULT_OVERLAP,
    hold_for_retries: bool = False,
    post_load: PostLoadHook | None = None,
) -> DataFrame:
    """Load new shift reports, which use month-first dates, and return the upserted responses."""
    settings = replace(SHIFT_SETTINGS, post_load=post_load)
    policy = IncrementalPolicy(overlap, hold_for_retries)
    load = load_from_watermark(
        Warehouse(spark, input_dir, output_dir), process, settings, policy
    )
    return load.responses.changes.drop("loaded_at_utc", "response_ordinal")


def intake_run_metrics(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the intake load and return its final status and counters from the run log."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    run = load_from_watermark(warehouse, INTAKE_PROCESS, INTAKE_SETTINGS).run
    run_state = run_events.compute_run_states(
        warehouse.read("run_events").filter(F.col("run_id") == run.run_id)
    )
    return run_state.select("run_id", "process_name", "status", *RUN_COUNTERS)


class _SimulatedCrash(BaseException):
    """Aborts a load as if the process were killed, so no error handler records the failure."""


def _simulate_crash() -> None:
    raise _SimulatedCrash


def intake_load_restart(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test crash recovery: abort the intake load between the header and response writes, then rerun it.

    The second run relies only on the state the first one persisted. Returns every staged submission
    with its response count and its merge action in the second run.
    """
    crashed_warehouse = Warehouse(spark, input_dir, output_dir)
    with contextlib.suppress(_SimulatedCrash):
        load_from_watermark(
            crashed_warehouse,
            INTAKE_PROCESS,
            replace(INTAKE_SETTINGS, after_headers=_simulate_crash),
        )
    load = load_from_watermark(
        Warehouse(spark, input_dir, crashed_warehouse.output_dir),
        INTAKE_PROCESS,
        INTAKE_SETTINGS,
    )
    response_counts = load.responses.table.groupBy("submission_id").count()
    return load.headers.table.join(response_counts, "submission_id", "left").select(
        *HEADER_COLUMNS,
        F.zeroifnull("count").alias("response_rows"),
        F.col(ACTION_COL).alias("restart_action"),
    )


def global_watermark_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    form_ids: Sequence[int] | None = None,
    lookback: timedelta = DAY_OVERLAP,
    skip_formless: bool = True,
    post_load: PostLoadHook | None = rebuild_intake_facts,
) -> DataFrame:
    """Load all forms from a single watermark, the latest creation time in staging."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    (start,) = (
        warehouse.read("staged_submissions")
        .agg(subtract_overlap(F.max("created_at_utc"), lookback))
        .first()
    )
    start = timestamp_literal(collected_instant(start))
    batch_filter = start.isNull() | (F.col("created_at_utc") > start)
    settings = MergeSettings(skip_formless=skip_formless, post_load=post_load)
    load = _load_all_listed(
        warehouse, "global_watermark_load", form_ids, start, batch_filter, settings
    )
    response_counts = load.landed.groupBy("submission_id", "detail_form_id").agg(
        F.count_if("is_loaded").alias("fetched")
    )
    return load.headers.changes.join(response_counts, "submission_id", "left").select(
        *HEADER_COLUMNS,
        ACTION_COL,
        F.coalesce("form_id", "detail_form_id").alias("response_form_id"),
        F.zeroifnull("fetched").alias("responses_fetched"),
    )


def window_backfill_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    form_ids: Sequence[int] | None = None,
    created_from: datetime = DEFAULT_START,
    created_until: datetime = BACKFILL_END,
    post_load: PostLoadHook | None = rebuild_intake_facts,
) -> DataFrame:
    """Backfill an inclusive time window without updating any watermark; return the staged headers in it."""
    in_window = F.col("created_at_utc").between(
        timestamp_literal(created_from), timestamp_literal(created_until)
    )
    warehouse = Warehouse(spark, input_dir, output_dir)
    settings = MergeSettings(post_load=post_load)
    exclusive_start = timestamp_literal(created_from - timedelta(microseconds=1))
    load = _load_all_listed(
        warehouse,
        "window_backfill_load",
        form_ids,
        exclusive_start,
        in_window,
        settings,
    )
    return load.headers.table.filter(in_window).select(*HEADER_COLUMNS, ACTION_COL)


def per_form_watermark_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    form_ids: Sequence[int] | None = None,
    lookback: timedelta = DAY_OVERLAP,
    post_load: PostLoadHook | None = refresh_all_facts,
) -> DataFrame:
    """Load each form from its own watermark, so a high-volume form cannot cause another's rows to be skipped."""
    warehouse = Warehouse(spark, input_dir, output_dir)
    run = RunTracker(warehouse, "per_form_watermark_load")
    with recording(warehouse, run), warehouse.atomically():
        forms = resolve_forms(warehouse, form_ids=form_ids)
        form_starts = watermarks.compute_form_starts(
            forms.filter(warehouse.read("staged_submissions")), forms.rows, lookback
        )
        form_starts = materialize(form_starts.select("form_id", "created_after"))

        def filter_pages(pages: DataFrame) -> DataFrame:
            pages_with_start = join_lookup(
                pages,
                form_starts.toDF("requested_form_id", "created_after"),
                ["requested_form_id"],
            )
            return make_created_after_filter(F.col("created_after"))(pages_with_start)

        list_entries = _read_list_entries(
            warehouse, run, forms, paging.DATA_UNTIL_FEW_MATCHES, filter_pages
        )
        entries_with_start = join_lookup(
            submissions.drop_null_creation_times(list_entries.filter("is_matching")),
            form_starts,
            ["form_id"],
        )
        new_entries = entries_with_start.filter(
            F.col("created_after").isNull()
            | (F.col("created_at_utc") > F.col("created_after"))
        )
        load = merge_batch(
            warehouse,
            run,
            new_entries,
            MergeSettings(PER_FORM_RULES, post_load=post_load),
        )
    response_counts = load.landed.filter("is_loaded").groupBy("submission_id").count()
    return join_lookup(
        load.headers.changes.join(response_counts, "submission_id", "left"),
        form_starts,
        ["form_id"],
    ).select(
        *HEADER_COLUMNS,
        "created_after",
        ACTION_COL,
        F.zeroifnull("count").alias("responses_fetched"),
    )


def _read_list_entries(
    warehouse: Warehouse,
    run: RunTracker,
    forms: FormSet,
    rule: paging.PagingRule,
    page_filter: PageFilter,
) -> DataFrame:
    listings = read_listings(warehouse, run.process, forms, rule, page_filter)
    run.warnings += listings.warnings
    return listings.sightings


def _load_all_listed(
    warehouse: Warehouse,
    process: str,
    form_ids: Sequence[int] | None,
    start: Column,
    batch_filter: Column,
    settings: MergeSettings,
) -> Load:
    """Load each submission on the forms' pages whose last list entry matches ``batch_filter``.

    The filter must only match entries created after ``start``. Entries for other forms are included,
    and the list's form ID takes precedence over the detail's.
    """
    run = RunTracker(warehouse, process)
    with recording(warehouse, run), warehouse.atomically():
        forms = resolve_forms(warehouse, form_ids=form_ids)
        page_filter = include_later_pages(make_created_after_filter(start))
        list_entries = _read_list_entries(
            warehouse, run, forms, paging.DATA_UNTIL_SHORT_PAGE, page_filter
        )
        settings = replace(settings, choose_form=audits.list_form_first)
        return merge_batch(
            warehouse,
            run,
            submissions.fill_header_defaults(list_entries),
            settings,
            batch_filter,
        )
