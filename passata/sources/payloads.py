"""Shared helpers for parsing the JSON HTTP response bodies of list pages, details and catalog pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passata.functions import variants
from passata.functions.parsing import parse_instant
from passata.functions.reuse import built_once
from passata.operators.evaluation import with_column_no_pushdown

HTTP_OK = 200

HEADER_SCHEMA = """
    id: variant, form_id: variant, submission_number: string, submission_name: string,
    created_at: string, revision: variant, status: variant"""


def with_parsed_body(df: DataFrame) -> DataFrame:
    """Parse ``body`` into a ``document`` column, which is null unless the status is 200 and the body is valid JSON."""
    return with_parsed_json(df, F.when(F.col("http_status") == HTTP_OK, F.col("body")))


def with_parsed_json(df: DataFrame, json_col: Column) -> DataFrame:
    """Parse ``json_col`` into a ``document`` column, which is null for invalid JSON.

    Duplicate object keys resolve to the last value. Spark only supports this through a session-level
    config, which this function enables as a side effect.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    document = F.coalesce(
        variants.parse_document(json_col),
        variants.parse_document(json_col, any_length=True),
    )
    parsed = df.withColumn("document", document)
    return with_column_no_pushdown(
        parsed, "document", F.when(variants.is_complete("document"), F.col("document"))
    )


def explode_elements(
    df: DataFrame, elements: Column, position_col: str, item_schema: str
) -> DataFrame:
    """Explode an array to one row per element. A null or empty array yields one row with null element fields.

    Adds the 1-based ``position_col``, the raw ``element``, and ``item``: a struct with the fields in
    ``item_schema``, null if the element is not an object. Extracting all fields in one cast is about
    twice as fast as looking them up individually.
    """
    exploded = df.select(
        "*", F.posexplode_outer(elements).alias(position_col, "element")
    )
    indexed = exploded.withColumn(position_col, F.col(position_col) + 1).drop(
        "document", "body"
    )
    return with_column_no_pushdown(
        indexed, "item", variants.as_object(F.col("element"), f"struct<{item_schema}>")
    )


@built_once
def header_columns() -> dict[str, Column]:
    """Return the typed submission header columns, excluding the id, from an ``item`` parsed with ``HEADER_SCHEMA``."""
    item = F.col("item")
    return {
        "form_id": variants.as_id(item["form_id"]),
        "submission_number": item["submission_number"],
        "submission_name": item["submission_name"],
        "created_at_utc": parse_instant(item["created_at"]),
        "revision": variants.as_boolean(item["revision"]),
        "status": item["status"].try_cast("string"),
    }
