"""Jobs that parse and audit landed list pages and details before staging."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passata.errors import MissingKeyError
from passata.operators import audits, paging, responses, submissions
from passata.operators.joins import anti_join
from passata.operators.responses import RESPONSE_COLUMNS, TYPED_COLUMNS
from passata.scratch import materialize
from passata.sources import details, pages
from passata.sources.schemas import HEADER_COLUMNS
from passata.sources.warehouse import Warehouse


def _read_distinct_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None
) -> DataFrame:
    return pages.deduplicate_pages(
        Warehouse(spark, input_dir, output_dir).read("submission_pages")
    )


def _read_current_responses(
    spark: SparkSession, input_dir: str, output_dir: str | None
) -> DataFrame:
    fetches = Warehouse(spark, input_dir, output_dir).read("submission_details")
    return responses.parse_responses_lenient(
        details.get_current_details(fetches)
    ).select(*RESPONSE_COLUMNS)


def list_page_sightings(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each submission entry on each list page into a typed header, regardless of envelope format.

    Unreadable pages are quarantined in ``failed_pages``.
    """
    tables = Warehouse(spark, input_dir, output_dir)
    raw_pages = tables.read("submission_pages")
    tables.replace(
        "failed_pages", pages.deduplicate_pages(pages.failed_pages(raw_pages))
    )
    return pages.sightings(pages.deduplicate_pages(raw_pages)).select(
        *pages.PAGE_KEY,
        "entry_position",
        "requested_form_id",
        "fetched_at_utc",
        *HEADER_COLUMNS,
        "is_matching",
    )


def list_page_profile(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile each list page's envelope, size and forms to show where the API ignores the form filter."""
    return paging.summarize_pages(
        pages.explode_page_entries(_read_distinct_pages(spark, input_dir, output_dir))
    )


def page_cutoff(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report whether each list page is within the intake loader's pagination cutoff, and why pagination stops."""
    entries = paging.delivery_entries(
        Warehouse(spark, input_dir, output_dir).read("submission_pages")
    )
    page_sizes = materialize(
        paging.compute_page_sizes(paging.page_summaries(entries), paging.UNTIL_NO_MATCH)
    )
    return paging.with_cutoff(
        page_sizes, paging.find_last_pages(page_sizes, paging.UNTIL_NO_MATCH)
    ).select(*pages.PAGE_KEY, "entry_count", "matching_count", "kept", "stop_reason")


def trial_batch_cap(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    limit_per_form: int = 5,
) -> DataFrame:
    """Return the first ``limit_per_form`` list entries of each form as the batch for a trial load."""
    matching_entries = submissions.filter_valid_ids(
        pages.extract_matching_entries(
            _read_distinct_pages(spark, input_dir, output_dir)
        )
    )
    return submissions.take_first_per_form(matching_entries, limit_per_form).select(
        "form_rank", *HEADER_COLUMNS
    )


def last_seen_submissions(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate list entries by submission, keeping the last entry's values and the first entry's position."""
    entries = submissions.drop_null_ids(
        pages.sightings(_read_distinct_pages(spark, input_dir, output_dir))
    )
    return submissions.with_batch_position(
        submissions.summarize_list_entries(entries)
    ).select(
        *HEADER_COLUMNS,
        "sighting_count",
        F.col("first_sighting.fetched_at_utc").alias("first_seen_at"),
        "last_seen_at",
        "batch_position",
    )


def latest_header_dedupe(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the header with the latest creation time for each listed submission, with defaults filled in."""
    entries = submissions.drop_null_ids(
        pages.sightings(_read_distinct_pages(spark, input_dir, output_dir))
    )
    return submissions.deduplicate_by_creation_time(
        submissions.fill_header_defaults(entries)
    )


def flatten_responses(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the responses of all current details to long format, accepting any of the API's key aliases."""
    return _read_current_responses(spark, input_dir, output_dir).drop(*TYPED_COLUMNS)


def typed_response_values(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each current response as a number, a date and a time using the intake loader's rules."""
    responses_df = _read_current_responses(spark, input_dir, output_dir)
    return responses_df.select(
        "submission_id", "response_ordinal", "response_id", "value_text", *TYPED_COLUMNS
    )


def response_length_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return landed fields that exceed the intake length limits, flagging those also over the shift limits."""
    violations = audits.overlong_fields(
        _read_current_responses(spark, input_dir, output_dir), audits.INTAKE_LIMITS
    )
    return violations.withColumn(
        "over_shift_limit", audits.exceeds_limits(audits.SHIFT_LIMITS)
    )


def flatten_drum_responses(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the responses of all valid current details, parsing values strictly by field type."""
    fetches = Warehouse(spark, input_dir, output_dir).read("submission_details")
    return responses.parse_responses_strict(details.get_valid_details(fetches)).select(
        *RESPONSE_COLUMNS
    )


def form_id_fallback(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the form ids in each submission's list entry and detail, and show which one each loader uses."""
    tables = Warehouse(spark, input_dir, output_dir)
    entries = submissions.filter_valid_ids(
        pages.sightings(tables.read("submission_pages"))
    )
    current_details = details.get_current_details(tables.read("submission_details"))
    return audits.compare_form_sources(
        submissions.get_latest_list_entries(entries), current_details
    )


def detail_quarantine(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the fetches into ``sound_fetches`` and ``quarantined_fetches`` and return the quarantined ones."""
    tables = Warehouse(spark, input_dir, output_dir)
    fetches = tables.read("submission_details")
    invalid_fetches = details.with_failure_reason(
        details.parse_fetches(fetches)
    ).filter(F.col("reason").isNotNull())
    with tables.atomically():
        quarantined = tables.replace(
            "quarantined_fetches",
            details.deduplicate_fetches(
                invalid_fetches.select(*fetches.columns, "reason")
            ),
        )
        valid_fetches = tables.replace(
            "sound_fetches",
            details.deduplicate_fetches(anti_join(fetches, quarantined, "fetch_id")),
        )
    return audits.with_recovered_flag(quarantined.drop("body"), valid_fetches)


def null_key_check(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Count landed rows with a missing key. With ``strict``, raise if any exist, to fail fast before a load."""
    tables = Warehouse(spark, input_dir, output_dir)
    checks = audits.check_required_keys(
        pages.sightings(pages.deduplicate_pages(tables.read("submission_pages"))),
        responses.extract_response_ids(
            details.get_current_details(tables.read("submission_details"))
        ),
    )
    if strict:
        checks = materialize(checks)
        if failed_checks := checks.filter(~F.col("passed")).collect():
            messages = (
                f"{check.check_name}: {check.bad_rows} rows, such as {check.sample_json}"
                for check in failed_checks
            )
            raise MissingKeyError("; ".join(messages))
    return checks


def detail_retry_queue(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write listed submissions that have no usable detail to ``detail_retry_queue`` for the collector."""
    tables = Warehouse(spark, input_dir, output_dir)
    matching_entries = pages.extract_matching_entries(tables.read("submission_pages"))
    latest_entries = submissions.get_latest_list_entries(
        submissions.filter_valid_ids(matching_entries)
    )
    missing_details = materialize(
        audits.find_missing_details(
            latest_entries, details.parse_fetches(tables.read("submission_details"))
        )
    )
    return tables.replace(
        "detail_retry_queue", audits.with_watermark_hold(missing_details)
    )
