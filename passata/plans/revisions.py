"""Propagate revisions of staged submissions, regardless of age, to the intake and drum tables.

The loaders select submissions by creation time, so they miss revisions made after the overlap window.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passata.functions.variants import is_valid_id
from passata.operators import registry
from passata.operators.drums import DRUM_KEY
from passata.operators.intake import NET_WEIGHT_COL
from passata.operators.joins import join_lookup
from passata.operators.merge import ACTION_COL, INSERT, UPDATE, with_load_time
from passata.operators.registry import DRUM_AREA, SHIFT_AREA
from passata.operators.responses import (
    INTAKE_RULES,
    RESPONSE_COLUMNS,
    SHIFT_RULES,
    parse_elements_lenient,
    parse_responses_strict,
)
from passata.plans.drum_loaders import upsert_wide_headers
from passata.plans.fact_tables import build_drums, build_intake_facts
from passata.scratch import materialize
from passata.sinks.bookkeeping import RunTracker, recording
from passata.sinks.upserts import Merged, reload_into
from passata.sources.details import get_current_details_for_batch
from passata.sources.payloads import HTTP_OK, with_parsed_json
from passata.sources.schemas import WIDE_HEADER_COLUMNS
from passata.sources.warehouse import Warehouse


def revised_submission_sync(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace the header, responses, fact and drums of each submission refetched since it was staged.

    Drums removed by a revision are deleted. All four tables are committed atomically, since updating only the
    header would make the next run skip the submission. Watermarks are unchanged. Returns a per-submission change report.
    """
    tables = Warehouse(spark, input_dir, output_dir)
    run = RunTracker(tables, "revised_submission_sync")
    with recording(tables, run), tables.atomically():
        batch = materialize(_read_revised_details(tables))
        submission_ids = batch.select("submission_id")
        parsed_responses = with_load_time(
            materialize(_parse_responses_by_area(batch, tables.read("form_registry")))
        )
        header_result, response_result = tables.publish_together(
            lambda: upsert_wide_headers(tables, batch),
            lambda: reload_into(
                tables, "staged_responses", parsed_responses, submission_ids
            ),
        )
        fact_result, drum_result = tables.publish_together(
            lambda: reload_into(
                tables,
                "intake_facts",
                build_intake_facts(tables, submission_ids),
                submission_ids,
            ),
            lambda: reload_into(
                tables,
                "staged_drums",
                build_drums(tables, submission_ids),
                submission_ids,
                DRUM_KEY,
            ),
        )
        updated_count = header_result.counts[UPDATE]
        inserted_count = response_result.counts[INSERT]
        run.counters.update(
            submissions_fetched=updated_count,
            submissions_after_filter=updated_count,
            submissions_updated=updated_count,
        )
        run.counters.update(
            responses_fetched=inserted_count, responses_inserted=inserted_count
        )
    return _build_change_report(batch, response_result, fact_result, drum_result)


def _read_revised_details(tables: Warehouse) -> DataFrame:
    """Return valid current details newer than their staged header, filtering on timestamps before reading bodies."""
    fetches = tables.read("submission_details")
    is_newer = F.col("loaded_at_utc").isNull() | (
        F.col("fetched_at_utc") > F.col("loaded_at_utc")
    )
    successful_fetches = fetches.filter(F.col("http_status") == HTTP_OK).groupBy(
        "submission_id"
    )
    latest_fetch_times = successful_fetches.agg(
        F.max("fetched_at_utc").alias("fetched_at_utc")
    )
    staged = tables.read("staged_submissions").select("submission_id", "loaded_at_utc")
    candidates = materialize(
        staged.join(latest_fetch_times, "submission_id")
        .filter(is_newer)
        .select(staged.columns)
    )
    current_details = get_current_details_for_batch(fetches, candidates, checked=True)
    return current_details.filter(F.col("reason").isNull() & is_newer).select(
        *WIDE_HEADER_COLUMNS
    )


def _parse_responses_by_area(batch: DataFrame, forms: DataFrame) -> DataFrame:
    """Parse responses with the loader rules for each form's process area: drum first, then shift, otherwise intake."""
    areas = registry.filter_by_area(forms, DRUM_AREA, SHIFT_AREA).groupBy("form_id")
    areas = areas.agg(F.bool_or(F.col("process_area") == DRUM_AREA).alias("is_drum"))
    details = join_lookup(batch, areas, ["form_id"])
    is_drum = F.col("is_drum")

    def parse_where(condition: Column) -> DataFrame:
        return with_parsed_json(details.filter(condition), F.col("raw_json"))

    lenient_df = parse_elements_lenient(parse_where(~is_drum), SHIFT_RULES).union(
        parse_elements_lenient(parse_where(is_drum.isNull()), INTAKE_RULES)
    )
    lenient_df = lenient_df.filter(is_valid_id("response_id")).select(*RESPONSE_COLUMNS)
    return lenient_df.union(
        parse_responses_strict(parse_where(is_drum)).select(*RESPONSE_COLUMNS)
    )


def _build_change_report(
    batch: DataFrame, response_result: Merged, fact_result: Merged, drum_result: Merged
) -> DataFrame:
    row_count = F.count("*")
    report = batch.select("submission_id", "form_id")
    drum_metrics = {
        "drums_inserted": F.count_if(F.col(ACTION_COL) == INSERT),
        "drums_updated": F.count_if(F.col(ACTION_COL) == UPDATE),
        "content_weight_kg": F.sum("content_weight"),
    }
    for changed_df, metrics in (
        (response_result.replaced, {"responses_deleted": row_count}),
        (response_result.changes, {"responses_inserted": row_count}),
        (fact_result.replaced, {"facts_deleted": row_count}),
        (fact_result.changes, {"net_weight_kg": F.max(NET_WEIGHT_COL)}),
        (drum_result.replaced, {"drums_before": row_count}),
        (drum_result.changes, drum_metrics),
    ):
        totals = changed_df.groupBy("submission_id").agg(
            *(agg_expr.alias(name) for name, agg_expr in metrics.items())
        )
        report = report.join(totals, "submission_id", "left")
    count_columns = [
        "responses_deleted",
        "responses_inserted",
        "facts_deleted",
        "drums_inserted",
        "drums_updated",
    ]
    drums_deleted = (F.col("drums_before") - F.col("drums_updated")).alias(
        "drums_deleted"
    )
    report = report.fillna(0, [*count_columns, "drums_before"])
    return report.select(
        "submission_id",
        "form_id",
        *count_columns,
        drums_deleted,
        "net_weight_kg",
        "content_weight_kg"
    )
