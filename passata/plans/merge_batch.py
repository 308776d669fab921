"""Steps shared by all merge loaders: deduplicate list entries, then upsert headers and responses."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passata.concurrency import run_concurrently
from passata.errors import MissingKeyError
from passata.functions.utc import collected_instant
from passata.functions.variants import is_valid_id
from passata.operators import audits, submissions
from passata.operators.evaluation import observe_metrics
from passata.operators.joins import KeyBounds, anti_join
from passata.operators.merge import INSERT, UPDATE, with_load_time
from passata.operators.responses import (
    INTAKE_RULES,
    RESPONSE_COLUMNS,
    LenientRules,
    parse_elements_lenient,
    winning_responses,
)
from passata.plans.fact_tables import PostLoadHook
from passata.scratch import materialize_with_metrics
from passata.sinks.bookkeeping import RunTracker
from passata.sinks.upserts import Merged, build_noop_result, upsert_into
from passata.sources.details import get_current_details_for_batch
from passata.sources.schemas import HEADER_COLUMNS
from passata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeSettings:
    """Parsing, validation and hook settings for merging a batch of submissions."""

    rules: LenientRules = INTAKE_RULES
    length_limits: Mapping[str, int] = field(default_factory=audits.INTAKE_LIMITS.copy)
    # Resolves a response's form ID from the list's and the detail's form ID columns.
    choose_form: Callable[[str, str], Column] = audits.detail_form_first
    # If True, responses with no resolved form ID are skipped; otherwise they fail the run.
    skip_formless: bool = True
    # Called after the headers are written and before any responses are written.
    after_headers: Callable[[], object] | None = None
    post_load: PostLoadHook | None = None


@dataclass(frozen=True)
class Load:
    """The result of a loader run."""

    run: RunTracker
    headers: Merged
    responses: Merged
    # At least one row per detail in the batch; ``is_loaded`` flags the responses accepted for loading.
    landed: DataFrame
    # The latest creation time across the list entries and the batch's details; None for an empty batch.
    latest_created_at: datetime | None
    # The process's watermark after the load, for loaders that persist one.
    watermark: datetime | None = None

    def earliest_without_detail(self) -> datetime | None:
        """Return the earliest creation time among the batch's submissions that had no usable detail."""
        unmatched_headers = anti_join(
            self.headers.changes, self.landed, "submission_id"
        )
        return collected_instant(
            submissions.filter_valid_ids(unmatched_headers)
            .agg(F.min("created_at_utc"))
            .first()[0]
        )


def merge_batch(
    warehouse: Warehouse,
    run: RunTracker,
    sightings: DataFrame,
    settings: MergeSettings,
    batch_filter: Column | None = None,
) -> Load:
    """Upsert each submission's last list entry, if it matches ``batch_filter``, and then its responses.

    Headers are committed first; responses and the post-load hook's tables are then committed together.
    Every step overwrites by key, so retrying an interrupted batch is idempotent. A loader that selects its
    batch based on the staged headers would not retry it, and must call this within ``warehouse.atomically()``.
    """
    spark = warehouse.spark
    deduplicated, list_metrics = materialize_with_metrics(
        submissions.summarize_list_entries(sightings),
        sightings=F.sum("sighting_count"),
        latest=F.max("latest_created_at"),
    )
    batch = submissions.drop_null_ids(
        deduplicated if batch_filter is None else deduplicated.filter(batch_filter)
    )
    bounds = KeyBounds.of(batch, "submission_id")
    parsed_responses = _parse_landed_responses(
        warehouse.read("submission_details"), batch, bounds, settings
    )
    run.counters.update(
        submissions_fetched=list_metrics["sightings"] or 0,
        submissions_after_filter=bounds.size,
    )
    if not bounds.size:
        log.info("no new submissions")
        headers = build_noop_result(warehouse, "staged_submissions")
        responses = build_noop_result(warehouse, "staged_responses")
        return Load(
            run, headers, responses, parsed_responses.limit(0), latest_created_at=None
        )

    headers, (landed, response_metrics) = run_concurrently(
        spark,
        lambda: _merge_headers(warehouse, run, batch, bounds),
        lambda: materialize_with_metrics(parsed_responses, **_build_response_metrics()),
    )
    if settings.after_headers:
        settings.after_headers()

    latest_detail_ts = _validate_responses(run, response_metrics)
    valid_responses = landed.filter("is_loaded").select(*RESPONSE_COLUMNS)
    with warehouse.atomically():
        responses, _ = run_concurrently(
            spark,
            lambda: _merge_responses(warehouse, run, valid_responses),
            lambda: _report_overlong_fields(
                warehouse, run, valid_responses, settings.length_limits
            ),
        )
        if settings.post_load:
            # A response that moved to another submission also affects its previous submission.
            changed_ids = batch.select("submission_id").union(
                responses.matched.select("submission_id")
            )
            settings.post_load(warehouse, changed_ids.distinct())
    timestamps = [
        collected_instant(ts) for ts in (list_metrics["latest"], latest_detail_ts) if ts
    ]
    return Load(run, headers, responses, landed, max(timestamps, default=None))


def _parse_landed_responses(
    details: DataFrame, batch: DataFrame, bounds: KeyBounds, settings: MergeSettings
) -> DataFrame:
    batch_keys = batch.select("submission_id", F.col("form_id").alias("list_form_id"))
    current_details = get_current_details_for_batch(
        details, batch_keys, bounds=bounds
    ).withColumn("detail_form_id", F.col("form_id"))
    is_loaded = is_valid_id("response_id")
    if settings.skip_formless:
        is_loaded &= F.col("form_id").isNotNull()
    return (
        parse_elements_lenient(current_details, settings.rules)
        .withColumn("form_id", settings.choose_form("list_form_id", "detail_form_id"))
        .select(
            *RESPONSE_COLUMNS,
            "detail_form_id",
            "created_at_utc",
            is_loaded.alias("is_loaded"),
        )
    )


def _merge_headers(
    warehouse: Warehouse, run: RunTracker, batch: DataFrame, bounds: KeyBounds
) -> Merged:
    source = with_load_time(batch.select(*HEADER_COLUMNS))
    merged = upsert_into(
        warehouse, "staged_submissions", source, ["submission_id"], bounds=bounds
    ).report()
    run.counters.update(
        submissions_inserted=merged.counts[INSERT],
        submissions_updated=merged.counts[UPDATE],
    )
    return merged


def _build_response_metrics() -> dict[str, Column]:
    """Build the aggregate expressions over landed rows that :func:`_validate_responses` needs."""
    is_missing_form = F.col("is_loaded") & F.col("form_id").isNull()
    return {
        "loaded": F.count_if("is_loaded"),
        "formless": F.count_if(is_missing_form),
        "example": F.min(
            F.when(
                is_missing_form,
                F.to_json(F.struct("submission_id", "response_id", "label")),
            )
        ),
        "latest": F.max("created_at_utc"),
    }


def _validate_responses(run: RunTracker, metrics: Mapping[str, Any]) -> datetime | None:
    """Record the response count, raise if any response has no form ID, and return the details' latest creation time."""
    run.counters.update(responses_fetched=metrics["loaded"])
    if metrics["formless"]:
        raise MissingKeyError(
            f"{metrics['formless']} responses have no form, such as {metrics['example']}"
        )
    return metrics["latest"]


def _merge_responses(
    warehouse: Warehouse, run: RunTracker, responses: DataFrame
) -> Merged:
    source = with_load_time(winning_responses(responses))
    merged = upsert_into(
        warehouse,
        "staged_responses",
        source,
        ["response_id"],
        source_keys=responses,
        remember=["submission_id"],
    ).report()
    run.counters.update(
        responses_inserted=merged.counts[INSERT],
        responses_updated=merged.counts[UPDATE],
    )
    return merged


def _report_overlong_fields(
    warehouse: Warehouse,
    run: RunTracker,
    responses: DataFrame,
    limits: Mapping[str, int],
) -> None:
    """Record the fields that a database with narrower columns would truncate. They are still staged in full."""
    violations = audits.overlong_fields(responses, limits).withColumn(
        "run_id", F.lit(run.run_id).cast("bigint")
    )
    violations, observation = observe_metrics(violations, rows=F.count("*"))
    warehouse.append("overlong_fields", violations)
    if count := observation.get["rows"]:
        log.warning(
            "fields over their length limits: %d; see run %d in overlong_fields",
            count,
            run.run_id,
        )
