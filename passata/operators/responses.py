"""Flatten parsed details into one row per answered field.

*Lenient* parsing accepts the service's alternative key names and tries to parse every value as a
number, a date and a time. *Strict* parsing, used by the drum loader, parses by field type only.
Both are row-level transforms that preserve the detail's columns, so they support batch and streaming.
Their column expressions are large and needed for every micro-batch, so they are built once and cached.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passata.functions import parsing, variants
from passata.functions.reuse import built_once
from passata.operators.dedupe import keep_max_per_key
from passata.operators.evaluation import with_column_no_pushdown
from passata.sources.details import get_response_elements
from passata.sources.payloads import explode_elements

RESPONSE_COLUMNS = (
    "submission_id",
    "response_ordinal",
    "response_id",
    "form_id",
    "entry_id",
    "field_type",
    "label",
    "export_label",
    "displayed",
    "value_text",
    "value_numeric",
    "value_date",
    "value_time",
    "value_json",
    "multi_key",
)
TYPED_COLUMNS = ("value_numeric", "value_date", "value_time")

# The service's field types that hold a typed value.
NUMBER_TYPES = ("Decimal", "Calculation")
DATE_TYPE = "Date"
TIME_TYPE = "Time"

_STRICT_ELEMENT_SCHEMA = """
    id: variant, entry_id: variant, type: string, label: string, export_label: string,
    displayed: variant, value: variant, multi_key: string"""
_LENIENT_ELEMENT_SCHEMA = f"""{_STRICT_ELEMENT_SCHEMA},
    field_type: variant, value_text: variant, key: string, field_key: string,
    value_numeric: string, value_date: string, value_time: string"""


@dataclass(frozen=True)
class LenientRules:
    """Date and time parsing options that vary between the lenient loaders."""

    dates: tuple[str, ...] = parsing.INTAKE_DATE_FORMATS
    am_pm: bool = True


INTAKE_RULES = LenientRules()
SHIFT_RULES = LenientRules(dates=parsing.SHIFT_DATE_FORMATS)
PER_FORM_RULES = LenientRules(am_pm=False)


def extract_response_ids(details: DataFrame) -> DataFrame:
    """Return one row per response object, with the raw ``element`` and its ``response_id``."""
    return _with_response_id(
        _explode_responses(details, "id: variant").filter(F.col("item").isNotNull())
    )


def parse_elements_lenient(
    details: DataFrame, rules: LenientRules = INTAKE_RULES
) -> DataFrame:
    """Parse every element leniently. Each detail produces at least one row, with or without an id."""
    raw_value = variants.coalesce_variant(F.col("item.value_text"), F.col("item.value"))
    elements = (
        _explode_responses(details, _LENIENT_ELEMENT_SCHEMA)
        .withColumn("raw_value", raw_value)
        .withColumns(_lenient_text_columns())
    )
    return (
        _with_response_id(elements)
        .withColumns(_lenient_typed_columns(rules))
        .drop("item", "element", "raw_value")
    )


def parse_responses_lenient(
    details: DataFrame, rules: LenientRules = INTAKE_RULES
) -> DataFrame:
    """Leniently parse responses with a valid id. ``form_id`` is null unless the payload has a valid one."""
    return parse_elements_lenient(details, rules).filter(
        variants.is_valid_id("response_id")
    )


def parse_responses_strict(valid_details: DataFrame) -> DataFrame:
    """Parse the responses of valid details by field type, keeping each response's full JSON."""
    elements = (
        _explode_responses(valid_details, _STRICT_ELEMENT_SCHEMA)
        .filter(F.col("item").isNotNull())
        .withColumns(_strict_text_columns())
    )
    return (
        _with_response_id(elements)
        .withColumns(_strict_typed_columns())
        .drop("item", "element")
    )


def winning_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate by ``response_id``, keeping the last response of the highest ``submission_id``."""
    return keep_max_per_key(
        responses, ["response_id"], ["submission_id", "response_ordinal"]
    )


def _explode_responses(details: DataFrame, element_schema: str) -> DataFrame:
    return explode_elements(
        details.drop("raw_json"),
        get_response_elements(),
        "response_ordinal",
        element_schema,
    )


def _with_response_id(df: DataFrame) -> DataFrame:
    """Add ``response_id``. Applied between the text and typed projections to keep each small enough for codegen."""
    return with_column_no_pushdown(df, "response_id", variants.as_id(F.col("item.id")))


def _common_text_columns(item: Column) -> dict[str, Column]:
    return {
        "entry_id": variants.as_id(item["entry_id"]),
        "label": item["label"],
        "export_label": item["export_label"],
    }


@built_once
def _lenient_text_columns() -> dict[str, Column]:
    item = F.col("item")
    field_type = F.col("item.field_type")
    return {
        **_common_text_columns(item),
        "form_id": variants.valid_id_or_null("form_id"),
        "field_type": F.when(
            variants.is_truthy(field_type), field_type.try_cast("string")
        ).otherwise(item["type"]),
        "displayed": variants.as_flag(item["displayed"]),
        "value_text": variants.as_text(F.col("raw_value")),
        "multi_key": F.coalesce("item.multi_key", "item.key", "item.field_key"),
    }


@built_once
def _lenient_typed_columns(rules: LenientRules) -> dict[str, Column]:
    """Build the typed columns. A typed value from the service overrides the text, even if it fails to parse."""
    item = F.col("item")
    text = F.col("value_text")
    source_date = F.col("item.value_date")
    return {
        "value_numeric": parsing.parse_decimal(
            F.coalesce(item["value_numeric"], parsing.remove_commas(text))
        ),
        "value_date": F.when(
            source_date.isNull(), parsing.parse_date(text, rules.dates)
        ).otherwise(parsing.parse_date(source_date, parsing.ISO_DATE_FORMATS)),
        "value_time": parsing.parse_time(
            F.coalesce(item["value_time"], text), rules.am_pm
        ),
        "value_json": F.when(variants.is_container(F.col("raw_value")), text),
    }


@built_once
def _strict_text_columns() -> dict[str, Column]:
    item = F.col("item")
    return {
        **_common_text_columns(item),
        "field_type": item["type"],
        "displayed": variants.is_truthy(item["displayed"]),
        "value_text": variants.as_text(item["value"]),
        "value_json": F.col("element").try_cast("string"),
        "multi_key": item["multi_key"],
    }


@built_once
def _strict_typed_columns() -> dict[str, Column]:
    field_type = F.col("field_type")
    text = F.col("value_text")
    return {
        "value_numeric": F.when(
            field_type.isin(*NUMBER_TYPES), parsing.parse_decimal(text)
        ),
        "value_date": F.when(
            field_type == DATE_TYPE, parsing.parse_date(text, parsing.DRUM_DATE_FORMATS)
        ),
        "value_time": F.when(field_type == TIME_TYPE, parsing.parse_time(text)),
    }
