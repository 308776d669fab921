"""Loaders for drum fill forms, where a revision can remove whole drums.

An upsert would leave the removed responses behind, so these loaders replace all responses of every
submission they load. A submission without a valid detail is quarantined and its staged rows are unchanged.
"""

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passata.functions.utc import collected_instant, ensure_timezone, timestamp_literal
from passata.operators import paging, submissions
from passata.operators.evaluation import create_single_row_df
from passata.operators.merge import ACTION_COL, INSERT, UPDATE, with_load_time
from passata.operators.registry import DRUM_AREA, DRUM_PROCESS, FormSet
from passata.operators.responses import TYPED_COLUMNS, parse_responses_strict
from passata.operators.run_events import FAILED
from passata.operators.watermarks import (
    DAY_OVERLAP,
    DEFAULT_INCREMENTAL_POLICY,
    DEFAULT_START,
    DEFAULT_OVERLAP,
    IncrementalPolicy,
)
from passata.plans.fact_tables import PostLoadHook
from passata.plans.forms import require_active_forms
from passata.plans.listings import make_created_after_filter, read_listings
from passata.scratch import materialize, materialize_with_metrics
from passata.sinks.bookkeeping import ProcessControl, recording
from passata.sinks.upserts import Merged, reload_into, build_noop_result, upsert_into
from passata.sources.details import get_current_details_for_batch, get_response_elements
from passata.sources.payloads import with_parsed_json
from passata.sources.schemas import WIDE_HEADER_COLUMNS
from passata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReloadResult:
    """The write results and metrics of a drum load."""

    forms: FormSet
    # One row per submission: ``list_form_id``, ``response_count`` and the ``reason`` if it failed.
    batch: DataFrame
    headers: Merged
    responses: Merged
    sightings: int
    size: int
    errors: int
    warnings: list[str]
    # The latest creation time across list entries and details, including failed submissions.
    latest_created_at: datetime | None
    earliest_failed_at: datetime | None

    def counters(self) -> dict[str, int]:
        """Return the summary counts for the load."""
        return {
            "submissions_fetched": self.sightings,
            "submissions_after_filter": self.size,
            "submissions_inserted": self.headers.counts[INSERT],
            "submissions_updated": self.headers.counts[UPDATE],
            "submission_errors": self.errors,
            "responses_deleted": self.responses.replaced_count,
            "responses_inserted": self.responses.counts[INSERT],
        }


@dataclass(frozen=True)
class ReloadSettings:
    """Optional settings for a drum batch: an upper bound on creation time and a post-load hook."""

    created_until: datetime | None = None
    post_load: PostLoadHook | None = None


def reload_window(
    tables: Warehouse, created_after: datetime, settings: ReloadSettings
) -> ReloadResult:
    """Atomically replace the headers and responses of listed drum submissions created in a time window."""
    forms = require_active_forms(tables, DRUM_PROCESS, DRUM_AREA)
    start = timestamp_literal(created_after)
    listings = read_listings(
        tables,
        DRUM_PROCESS,
        forms,
        paging.UNTIL_SHORT_PAGE,
        make_created_after_filter(start),
    )
    created_at = F.col("created_at_utc")
    entries = submissions.filter_valid_ids(listings.sightings).filter(
        F.col("is_matching") & (created_at > start)
    )
    if settings.created_until is not None:
        entries = entries.filter(
            created_at <= timestamp_literal(settings.created_until)
        )

    batch, metrics = materialize_with_metrics(
        _join_details(
            materialize(submissions.summarize_list_entries(entries)),
            tables.read("submission_details"),
        ),
        sighted=F.zeroifnull(F.sum("sighting_count")),
        size=F.count("*"),
        errors=F.count("reason"),
        latest=F.max(F.greatest("latest_created_at", created_at)),
        earliest_failed=F.min(
            F.when(F.col("reason").isNotNull(), F.col("latest_created_at"))
        ),
    )
    entry_count = metrics["sighted"]
    batch_size = metrics["size"]
    error_count = metrics["errors"]
    if batch_size:
        headers, responses = _write_batch(tables, batch)
        if settings.post_load:
            settings.post_load(tables, headers.changes.select("submission_id"))
    else:
        headers = build_noop_result(tables, "staged_submissions")
        responses = build_noop_result(tables, "staged_responses")
    log.info(
        "reloaded %d drum submissions and set %d aside",
        batch_size - error_count,
        error_count,
    )
    timestamps = map(collected_instant, (metrics["latest"], metrics["earliest_failed"]))
    return ReloadResult(
        forms,
        batch,
        headers,
        responses,
        entry_count,
        batch_size,
        error_count,
        listings.warnings,
        *timestamps,
    )


def reload_from_watermark(
    tables: Warehouse,
    settings: ReloadSettings,
    policy: IncrementalPolicy = DEFAULT_INCREMENTAL_POLICY,
) -> tuple[ReloadResult, ProcessControl]:
    """Reload submissions created since the drum watermark, then update the watermark."""
    control = ProcessControl(tables, DRUM_PROCESS, policy.overlap)
    with recording(tables, control):
        result = reload_window(tables, control.start, settings)
        control.finish(
            "; ".join(
                [
                    f"{result.size} submissions, {result.errors} of them set aside",
                    *result.warnings,
                ]
            ),
            result.latest_created_at or control.watermark,
            result.earliest_failed_at if policy.hold_for_retries else None,
            # A detail's creation time can be later than its list entry's, and so exceed the batch's upper bound.
            ensure_timezone(settings.created_until),
        )
    return result, control


def reload_responses(tables: Warehouse, valid_details: DataFrame) -> Merged:
    """Replace staged responses with those parsed from the ``raw_json`` of valid, materialized details."""
    parsed = with_parsed_json(
        valid_details.select("submission_id", "form_id", "raw_json"), F.col("raw_json")
    )
    responses = with_load_time(materialize(parse_responses_strict(parsed)))
    return reload_into(
        tables, "staged_responses", responses, valid_details.select("submission_id")
    )


def upsert_wide_headers(tables: Warehouse, valid_details: DataFrame) -> Merged:
    """Upsert all header columns and the raw payload from valid, materialized details."""
    source = with_load_time(valid_details.select(*WIDE_HEADER_COLUMNS))
    return upsert_into(tables, "staged_submissions", source, ["submission_id"]).report()


def drum_fill_incremental_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    overlap: timedelta = DEFAULT_OVERLAP,
    hold_for_retries: bool = False,
    created_until: datetime | None = None,
    post_load: PostLoadHook | None = None,
) -> DataFrame:
    """Reload new drum submissions and return each with its merge action and the new watermark."""
    settings = ReloadSettings(created_until, post_load)
    policy = IncrementalPolicy(overlap, hold_for_retries)
    result, control = reload_from_watermark(
        Warehouse(spark, input_dir, output_dir), settings, policy
    )
    return (
        result.batch.join(
            result.headers.changes.select("submission_id", ACTION_COL),
            "submission_id",
            "left",
        )
        .join(
            result.responses.replaced.groupBy("submission_id").count(),
            "submission_id",
            "left",
        )
        .select(
            "submission_id",
            F.col("list_form_id").alias("form_id"),
            F.coalesce(ACTION_COL, F.lit(FAILED)).alias(ACTION_COL),
            F.zeroifnull("count").alias("responses_deleted"),
            F.col("response_count").alias("responses_inserted"),
            timestamp_literal(control.watermark_after).alias("new_watermark"),
        )
    )


def drum_fill_day_overlap_load(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the drum load with a one-day overlap and return one summary row. Intended for unattended runs."""
    tables = Warehouse(spark, input_dir, output_dir)
    result, control = reload_from_watermark(
        tables, ReloadSettings(), IncrementalPolicy(DAY_OVERLAP)
    )
    return create_single_row_df(
        spark,
        created_after=timestamp_literal(control.start),
        **{
            name: F.lit(count).cast("bigint")
            for name, count in result.counters().items()
        },
        response_rows_after=result.responses.table.agg(F.count("*")).scalar(),
        new_watermark=timestamp_literal(control.watermark_after),
    )


def drum_fill_full_reload(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    created_after: datetime = DEFAULT_START,
    created_until: datetime | None = None,
) -> DataFrame:
    """Reload all drum submissions in a time window, ignoring the watermark, and return their forms' responses."""
    tables = Warehouse(spark, input_dir, output_dir)
    settings = ReloadSettings(created_until)
    result = reload_window(tables, created_after, settings)
    return result.forms.filter(result.responses.table).select(
        *(
            "response_id",
            "submission_id",
            "form_id",
            "field_type",
            "label",
            "value_text",
            *TYPED_COLUMNS,
        ),
        *(
            "multi_key",
            "response_ordinal",
            (F.col(ACTION_COL) == INSERT).alias("reloaded"),
        ),
    )


def _join_details(listed_submissions: DataFrame, details: DataFrame) -> DataFrame:
    response_count = F.when(
        F.col("reason").isNull(), F.array_size(get_response_elements())
    )
    checked_details = get_current_details_for_batch(
        details, listed_submissions.select("submission_id"), checked=True
    ).select(
        *WIDE_HEADER_COLUMNS,
        "fetch_id",
        "reason",
        response_count.cast("bigint").alias("response_count"),
    )
    return (
        listed_submissions.select(
            "submission_id",
            F.col("form_id").alias("list_form_id"),
            "sighting_count",
            "latest_created_at",
        )
        .join(checked_details, "submission_id", "left")
        .withColumn(
            "reason",
            F.when(F.col("fetch_id").isNull(), "no_usable_detail").otherwise(
                F.col("reason")
            ),
        )
        .fillna({"response_count": 0})
    )


def _write_batch(tables: Warehouse, batch: DataFrame) -> tuple[Merged, Merged]:
    valid_details = batch.filter(F.col("reason").isNull())
    failed_submissions = batch.filter(F.col("reason").isNotNull()).select(
        "submission_id",
        F.col("list_form_id").alias("form_id"),
        "fetch_id",
        "reason",
        "raw_json",
    )
    headers, responses, _ = tables.publish_together(
        lambda: upsert_wide_headers(tables, valid_details),
        lambda: reload_responses(tables, valid_details),
        # Scope the reload to the whole batch so that recovered submissions are removed from quarantine.
        lambda: reload_into(
            tables,
            "quarantined_submissions",
            failed_submissions,
            batch.select("submission_id"),
        ),
    )
    return headers, responses
