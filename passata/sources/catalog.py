"""Parse landed form catalog pages, each either an array of forms or ``results`` with a ``next`` link."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passata.functions import variants
from passata.sources.payloads import explode_elements, with_parsed_body

PAGE_KEY = ("crawl_id", "url")
FORM_COLUMNS = ("form_id", "name", "status", "updated_at")


def explode_catalog_entries(pages: DataFrame) -> DataFrame:
    """Deduplicate pages and explode them to one row per entry. A page with no entries yields one row with null entry fields."""
    root_array = variants.extract("document", "", "array<variant>")
    envelope = variants.extract("document", "", "struct<next: string>")
    parsed = with_parsed_body(pages.dropDuplicates(list(PAGE_KEY))).withColumns(
        {
            "failed": envelope.isNull() & root_array.isNull(),
            "next_url": F.nullif(envelope["next"], F.lit("")),
        }
    )
    elements = F.coalesce(
        variants.extract("document", ".results", "array<variant>"), root_array
    )
    item_schema = "id: variant, name: string, status: string, updated_at: string"
    return explode_elements(parsed, elements, "entry_position", item_schema).select(
        *PAGE_KEY,
        "fetched_at_utc",
        "failed",
        "next_url",
        "entry_position",
        F.col("item").isNotNull().alias("is_form"),
        variants.as_id(F.col("item.id")).alias("form_id"),
        "item.name",
        "item.status",
        "item.updated_at",
    )


def extract_catalog_forms(pages: DataFrame) -> DataFrame:
    """Return the forms on every parseable page, including pages not reachable through the crawl's pagination links."""
    return explode_catalog_entries(pages).filter("is_form")
