"""Parse landed list pages. A *sighting* is a list entry: one occurrence of a submission on a page.

Except for :func:`deduplicate_pages`, these transformations are stateless, so they also work on streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passata.functions import variants
from passata.functions.reuse import built_once
from passata.sources.payloads import (
    HEADER_SCHEMA,
    HTTP_OK,
    explode_elements,
    header_columns,
    with_parsed_body,
)

PAGE_KEY = ("listing_id", "page_no")
LIST_ENTRY_ORDER = ("fetched_at_utc", *PAGE_KEY, "entry_position")

# Envelope keys to try, in order, when a page has no "data" key.
FALLBACK_ENVELOPES = ("items", "submissions")


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate pages by ``PAGE_KEY``. Only jobs that count or list entries need this shuffle."""
    return pages.dropDuplicates(list(PAGE_KEY))


def failed_pages(pages: DataFrame) -> DataFrame:
    """Filter to the pages that did not return HTTP 200 with valid JSON, leaving their columns unchanged."""
    return with_parsed_body(pages).filter(F.col("document").isNull()).drop("document")


def explode_page_entries(pages: DataFrame) -> DataFrame:
    """Explode pages to one row per entry, with header columns. A page with no entries yields one row with null entry fields."""
    envelope, entries = _extract_envelope_and_entries()
    parsed = with_parsed_body(pages).withColumn("envelope", envelope)
    item = F.col("item")
    return (
        explode_elements(parsed, entries, "entry_position", HEADER_SCHEMA)
        .withColumns(
            {
                "is_sighting": item.isNotNull(),
                "submission_id": variants.as_id(item["id"]),
                **header_columns(),
                "has_status": item["status"].isNotNull(),
            }
        )
        .withColumn(
            "is_matching", F.col("form_id").eqNullSafe(F.col("requested_form_id"))
        )
        .drop("item")
    )


def sightings(pages: DataFrame) -> DataFrame:
    """Return the list entries that are JSON objects, regardless of form id."""
    return explode_page_entries(pages.filter(F.col("http_status") == HTTP_OK)).filter(
        "is_sighting"
    )


def extract_matching_entries(pages: DataFrame) -> DataFrame:
    """Return the list entries that match the requested form id; the API also returns entries for other forms."""
    return sightings(pages).filter("is_matching")


@built_once
def _extract_envelope_and_entries() -> tuple[Column, Column]:
    """Return a parsed page's envelope name and entry array. A "data" key takes precedence even if its value is null."""

    def extract_array(path: str) -> Column:
        return variants.extract("document", path, "array<variant>")

    def has_path(path: str) -> Column:
        return variants.extract("document", path, "variant").isNotNull()

    envelope = F.when(F.col("document").isNull(), "failed").when(
        extract_array("").isNotNull(), "array"
    )
    envelope = envelope.when(has_path(".data"), "data")
    nested_entries = F.when(has_path(".data"), extract_array(".data"))
    for key in FALLBACK_ENVELOPES:
        envelope = envelope.when(has_path(f".{key}[0]"), key)
        nested_entries = nested_entries.when(
            has_path(f".{key}[0]"), extract_array(f".{key}")
        )
    return envelope.otherwise("none"), F.coalesce(
        extract_array(""), extract_array(".data"), nested_entries
    )
