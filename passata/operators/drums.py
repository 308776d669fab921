"""Pivot drum fill forms, in which seven header fields describe the shift and each repeat group is one drum."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passata.functions.parsing import DRUM_TABLE_DATE_FORMATS
from passata.functions.text import is_blank, trim, trim_to_null
from passata.operators import pivot
from passata.operators.joins import semi_join, join_lookup
from passata.operators.pivot import Field, pivot_fields

# Mapping from drum fill form labels to output columns.
SHIFT_FIELDS = (
    Field("series_number", "Series Number", pivot.text, aliases=("Seies Number",)),
    Field("start_date", "Start Date", pivot.date(DRUM_TABLE_DATE_FORMATS)),
    Field("shift_time", "Shift Time", pivot.text),
    Field("shift_start_time", "Shift Start Time", pivot.time),
    Field("shift_supervisor", "Shift Supervisor", pivot.text),
    Field("quality_assistant", "Quality Assistant", pivot.text),
    Field("drum_fillers", "Drum Fillers", pivot.text),
)
DRUM_FIELDS = (
    Field("drum_number", "Drum Number", pivot.staged_number),
    Field("barcode", "Barcode", pivot.text),
    Field("drum_type", "Drum Type", pivot.text),
    Field(
        "foil_bag_batch_number", "Foil Bag Batch Number", pivot.staged_number_or_text
    ),
    Field("product_batch_number", "Product Batch Number", pivot.text),
    Field("filling_time", "Filling Time", pivot.time),
    Field("lid_seal_status", "Lid Seal Good/Bad", pivot.text),
    Field("packaging_weight", "Packaging weight", pivot.staged_number),
    Field("content_weight", "Content Weight", pivot.staged_number),
    Field("gross_weight", "Gross Weight", pivot.staged_number),
    Field("comment_text", "Comment", pivot.text),
)

DRUM_KEY = ("submission_id", "multi_key")

# The join key includes form_id because a response matches a header only if both have the same form.
_HEADER_KEY = ["submission_id", "form_id"]
_HEADER_VALUES = ("submission_number", "created_at_utc", "status")


def pivot_shift_fields(headers: DataFrame, responses: DataFrame) -> DataFrame:
    """Return every header with the seven shift fields, pivoted from responses outside any repeat group."""
    order_by = ("multi_key", "response_id", "value_text")
    pivoted = pivot_fields(
        responses.filter(is_blank("multi_key")), _HEADER_KEY, SHIFT_FIELDS, order_by
    )
    return headers.select(*_HEADER_KEY, *_HEADER_VALUES).join(
        pivoted, _HEADER_KEY, "left"
    )


def pivot_drum_groups(responses: DataFrame) -> DataFrame:
    """Return one row per submission, form and trimmed group key, with the eleven drum fields as columns."""
    group_responses = responses.filter(~is_blank("multi_key")).withColumns(
        {"landed_key": F.col("multi_key"), "multi_key": trim("multi_key")}
    )
    order_by = ("landed_key", "response_id", "value_text", "value_numeric")
    return pivot_fields(
        group_responses, [*_HEADER_KEY, "multi_key"], DRUM_FIELDS, order_by
    )


def get_groups_with_header(headers: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the rows from :func:`pivot_drum_groups` that have a matching header."""
    groups = semi_join(pivot_drum_groups(responses), headers, *_HEADER_KEY, unique=True)
    return groups.select(*DRUM_KEY, *pivot.get_field_columns(DRUM_FIELDS))


def build_drum_rows(headers: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per drum with its header and shift fields. Responses are pivoted before any join."""
    return join_lookup(
        pivot_drum_groups(responses),
        pivot_shift_fields(headers, responses),
        _HEADER_KEY,
        "inner",
    ).select(
        *DRUM_KEY,
        "form_id",
        *_HEADER_VALUES,
        *pivot.get_field_columns(SHIFT_FIELDS),
        *pivot.get_field_columns(DRUM_FIELDS)
    )


def aggregate_shift_production(drums: DataFrame) -> DataFrame:
    """Aggregate drum counts, weights and bad lid seals by day and shift."""
    shift_name = F.coalesce(F.lower(trim_to_null("shift_time")), F.lit("unknown"))
    return (
        drums.filter(F.col("start_date").isNotNull())
        .groupBy("start_date", shift_name.alias("shift_name"))
        .agg(
            F.count("*").alias("drums_filled"),
            F.count_distinct("submission_id").alias("submission_count"),
            F.sum(F.zeroifnull("content_weight")).alias("content_weight_kg"),
            F.sum(F.zeroifnull("gross_weight")).alias("gross_weight_kg"),
            F.avg("content_weight").alias("avg_content_weight_kg"),
            F.count_if(F.col("content_weight").isNull()).alias("unweighed_drums"),
            F.count_if(F.lower(trim("lid_seal_status")) == "bad").alias("bad_seals"),
        )
    )
