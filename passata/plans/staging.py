"""Standalone merge jobs and data quality audits for the staging tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passata.concurrency import run_concurrently
from passata.operators import audits, registry, responses, submissions
from passata.operators.dedupe import max_row_struct
from passata.operators.joins import semi_join, join_lookup
from passata.operators.merge import ACTION_COL, INSERT, with_load_time
from passata.operators.responses import RESPONSE_COLUMNS, TYPED_COLUMNS
from passata.plans.drum_loaders import reload_responses, upsert_wide_headers
from passata.scratch import materialize
from passata.sinks.upserts import upsert_into
from passata.sources import details, pages
from passata.sources.schemas import HEADER_COLUMNS, WIDE_HEADER_COLUMNS
from passata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def submission_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert headers from list pages, preserving detail-only columns, and return the merged table."""
    tables = Warehouse(spark, input_dir, output_dir)
    matching_entries = pages.extract_matching_entries(tables.read("submission_pages"))
    latest_entries = submissions.get_latest_list_entries(
        submissions.drop_null_creation_times(
            submissions.drop_null_ids(matching_entries)
        )
    )
    source = with_load_time(materialize(latest_entries.select(*HEADER_COLUMNS)))
    merged = upsert_into(
        tables, "staged_submissions", source, ["submission_id"]
    ).report()
    return merged.table.select(*WIDE_HEADER_COLUMNS, ACTION_COL)


def wide_header_upsert(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the full header and raw payload of every valid current detail and return the merged table."""
    tables = Warehouse(spark, input_dir, output_dir)
    valid_details = materialize(
        details.get_valid_details(tables.read("submission_details")).select(
            *WIDE_HEADER_COLUMNS
        )
    )
    return upsert_wide_headers(tables, valid_details).table.select(
        *WIDE_HEADER_COLUMNS, ACTION_COL
    )


def response_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert current responses with a non-null form id, keyed on response id, and return the merged table."""
    tables = Warehouse(spark, input_dir, output_dir)
    landed = responses.parse_responses_lenient(
        details.get_current_details(tables.read("submission_details"))
    )
    landed = materialize(
        landed.filter(F.col("form_id").isNotNull()).select(*RESPONSE_COLUMNS)
    )
    source = with_load_time(responses.winning_responses(landed))
    merged = upsert_into(
        tables, "staged_responses", source, ["response_id"], source_keys=landed
    ).report()
    return merged.table.drop("value_json", "loaded_at_utc", "response_ordinal")


def response_delete_reload(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replace the responses of every submission with a valid current detail and return the merged table."""
    tables = Warehouse(spark, input_dir, output_dir)
    valid_details = details.get_valid_details(tables.read("submission_details"))
    merged = reload_responses(
        tables,
        materialize(valid_details.select("submission_id", "form_id", "raw_json")),
    )
    deleted_count, inserted_count = run_concurrently(
        spark, merged.replaced.count, merged.changes.count
    )
    log.info("staged_responses: deleted=%d, inserted=%d", deleted_count, inserted_count)
    return merged.table.select(
        *(
            "response_id",
            "submission_id",
            "form_id",
            "field_type",
            "label",
            "displayed",
            "value_text",
            *TYPED_COLUMNS,
        ),
        *(
            "multi_key",
            "response_ordinal",
            (F.col(ACTION_COL) == INSERT).alias("reloaded"),
        ),
    )


def revised_response_changes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the responses that a reload would add, change or remove for previously staged submissions."""
    tables = Warehouse(spark, input_dir, output_dir)
    staged = tables.read("staged_responses")
    current_details = details.get_current_details(
        semi_join(tables.read("submission_details"), staged, "submission_id")
    )
    landed = responses.parse_elements_lenient(current_details).select(
        "submission_id", "response_id", "response_ordinal", "value_text"
    )
    return audits.diff_responses(materialize(landed), staged)


def latest_response_dedupe(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the most recently loaded row and the row count for each staged response id."""
    order_columns = ("loaded_at_utc", "submission_id", "response_ordinal", "value_text")
    staged = Warehouse(spark, input_dir, output_dir).read("staged_responses")
    latest = staged.groupBy("response_id").agg(
        max_row_struct(order_columns, ["form_id", "label", "multi_key"]).alias(
            "latest"
        ),
        F.count("*").alias("copies"),
    )
    value_columns = (
        "submission_id",
        "loaded_at_utc",
        "response_ordinal",
        "value_text",
        "form_id",
        "label",
        "multi_key",
    )
    return latest.select(
        "response_id", *(f"latest.{name}" for name in value_columns), "copies"
    )


def active_form_submissions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the staged submissions for each process's active forms."""
    tables = Warehouse(spark, input_dir, output_dir)
    process_forms = registry.get_active_process_forms(tables.read("form_registry"))
    process_submissions = join_lookup(
        tables.read("staged_submissions"), process_forms, ["form_id"], "inner"
    )
    return process_submissions.select("process_name", *HEADER_COLUMNS)


def staging_integrity_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return submissions with orphaned responses, no responses, a missing form, mismatched forms or duplicate ids."""
    tables = Warehouse(spark, input_dir, output_dir)
    return audits.find_staging_issues(
        tables.read("staged_submissions"), tables.read("staged_responses")
    )
