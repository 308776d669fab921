"""Parse and validate landed submission details.

A fetch is *usable* if it returned HTTP 200 and a JSON object with a valid id. It is *valid* if it
also has a valid form id and every response is an object with a valid id. A submission's *current
detail* is its latest usable fetch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passata.functions import variants
from passata.functions.parsing import parse_instant
from passata.functions.reuse import built_once
from passata.operators.dedupe import keep_max_per_key
from passata.operators.evaluation import with_column_no_pushdown
from passata.operators.joins import KeyBounds, prune_to_batch_keys
from passata.sources.payloads import (
    HEADER_SCHEMA,
    HTTP_OK,
    header_columns,
    with_parsed_body,
)

FETCH_ORDER = ("fetched_at_utc", "fetch_id")
FETCH_COLUMNS = ("fetch_id", "submission_id", "fetched_at_utc", "http_status", "body")

_WIDE_HEADER_SCHEMA = f"{HEADER_SCHEMA}, client_guid: string, revised_at: string, department_id: variant, user_id: variant"


def deduplicate_fetches(fetches: DataFrame) -> DataFrame:
    """Deduplicate fetches by ``fetch_id``."""
    return fetches.dropDuplicates(["fetch_id"])


def get_response_elements() -> Column:
    """Return the ``responses`` array of a parsed fetch, or null if it has none."""
    return variants.extract("document", ".responses", "array<variant>")


def response_count() -> Column:
    """Count the objects in a parsed fetch's ``responses``, including those without a valid id."""
    objects = F.filter(
        get_response_elements(),
        lambda element: variants.as_object(element, "struct<>").isNotNull(),
    )
    return F.zeroifnull(F.array_size(objects)).cast("bigint")


def parse_fetches(details: DataFrame) -> DataFrame:
    """Add the parsed ``document``, the wide header columns and ``is_usable`` to every fetch."""
    header = variants.extract("document", "", f"struct<{_WIDE_HEADER_SCHEMA}>")
    return (
        with_column_no_pushdown(with_parsed_body(details), "item", header)
        .withColumns(_build_wide_header_columns())
        .drop("item")
    )


def parse_usable_fetches(details: DataFrame) -> DataFrame:
    """Parse fetches and keep the usable ones, without deduplicating."""
    return parse_fetches(details.filter(F.col("http_status") == HTTP_OK)).filter(
        "is_usable"
    )


def get_current_details(details: DataFrame) -> DataFrame:
    """Return the latest usable fetch per submission, parsed. Only columns used downstream are shuffled."""
    return keep_max_per_key(
        parse_usable_fetches(details), ["submission_id"], FETCH_ORDER
    )


def get_current_details_for_batch(
    details: DataFrame,
    batch: DataFrame,
    checked: bool = False,
    bounds: KeyBounds | None = None,
) -> DataFrame:
    """Join a materialized batch of distinct submissions to their current details.

    Fetches are pruned at scan time, parsed, validated by :func:`with_failure_reason` if ``checked``, and
    reduced to one per submission before their only shuffle, whose partitioning the join reuses.
    """
    fetches = parse_usable_fetches(
        prune_to_batch_keys(details, batch, "submission_id", bounds=bounds)
    )
    latest = keep_max_per_key(
        with_failure_reason(fetches) if checked else fetches,
        ["submission_id"],
        FETCH_ORDER,
    )
    return latest.join(batch, "submission_id")


def with_failure_reason(fetches: DataFrame, check_responses: bool = True) -> DataFrame:
    """Add ``reason`` to parsed fetches: the first failed validation check, or null if all checks pass."""
    return with_column_no_pushdown(
        fetches, "reason", _first_failure_reason(check_responses)
    )


def get_valid_details(details: DataFrame) -> DataFrame:
    """Return the current details that pass validation, with no fallback to an earlier valid fetch."""
    return (
        with_failure_reason(get_current_details(details))
        .filter(F.col("reason").isNull())
        .drop("reason")
    )


@built_once
def _build_wide_header_columns() -> dict[str, Column]:
    item = F.col("item")
    return {
        "is_object": item.isNotNull(),
        "is_usable": variants.is_valid_id(variants.as_id(item["id"])),
        **header_columns(),
        "revision": variants.is_truthy(item["revision"]),
        "client_guid": item["client_guid"],
        "revised_at_utc": parse_instant(item["revised_at"]),
        "department_id": variants.as_id(item["department_id"]),
        "user_id": variants.as_id(item["user_id"]),
        "raw_json": F.col("body"),
    }


@built_once
def _first_failure_reason(check_responses: bool) -> Column:
    def has_invalid_id(element: Column) -> Column:
        return ~variants.is_valid_id(
            variants.as_id(variants.as_object(element, "struct<id: variant>")["id"])
        )

    reason = (
        F.when(~F.col("http_status").eqNullSafe(HTTP_OK), "http_error")
        .when(F.col("document").isNull(), "bad_json")
        .when(~F.col("is_object"), "not_object")
        .when(~F.col("is_usable"), "missing_id")
        .when(~variants.is_valid_id("form_id"), "missing_form")
    )
    return (
        reason.when(F.exists(get_response_elements(), has_invalid_id), "bad_response")
        if check_responses
        else reason
    )
