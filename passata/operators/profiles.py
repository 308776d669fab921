"""Profile payloads and staged answers to discover a form's structure and data quality issues."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from passata.functions import parsing, variants
from passata.functions.text import is_blank, trim, trim_to_empty
from passata.functions.utc import seconds_between
from passata.operators import intake
from passata.operators.evaluation import with_column_no_pushdown
from passata.operators.responses import DATE_TYPE, NUMBER_TYPES, TIME_TYPE
from passata.sources.details import get_response_elements

DATE_FORMATS_BY_LOADER = {
    "intake_reading": parsing.INTAKE_DATE_FORMATS,
    "shift_reading": parsing.SHIFT_DATE_FORMATS,
    "drum_reading": parsing.DRUM_DATE_FORMATS,
    "shaper_reading": parsing.DRUM_TABLE_DATE_FORMATS,
}

# 2^14 HyperLogLog registers give a standard error below 1% using at most 16 KB per sketch.
_SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000


def payload_structure(details: DataFrame) -> DataFrame:
    """Profile the containers, keys and repeat groups of each parsed detail payload."""

    def get_array_size(path: str) -> Column:
        return F.zeroifnull(
            F.array_size(variants.extract("document", path, "array<variant>"))
        ).cast("bigint")

    def get_sorted_keys(map_col: Column) -> Column:
        return F.coalesce(F.sort_array(F.map_keys(map_col)), F.array())

    def has_group_key(element: Column) -> Column:
        """Return whether an element has a group key, or null if it is not an object."""
        response = variants.as_object(element, "struct<multi_key: string>")
        return response != F.struct(F.lit(None).cast("string").alias("multi_key"))

    map_type = "map<string, variant>"
    group_flags = F.col("grouped")
    first_object_index = (
        F.array_position(F.transform(group_flags, F.isnotnull), True).cast("int") - 1
    )
    elements_df = with_column_no_pushdown(
        details, "elements", F.coalesce(get_response_elements(), F.array())
    )
    return with_column_no_pushdown(
        elements_df, "grouped", F.transform("elements", has_group_key)
    ).select(
        "submission_id",
        "form_id",
        variants.extract("document", ".responses", "variant")
        .isNotNull()
        .alias("has_responses"),
        variants.extract("document", ".repeatable_sections", "variant")
        .isNotNull()
        .alias("has_sections"),
        F.size(F.array_compact(group_flags)).cast("bigint").alias("response_count"),
        get_array_size(".repeatable_sections").alias("section_count"),
        F.array_contains(F.array_compact(group_flags), True).alias("any_multi_key"),
        get_sorted_keys(
            variants.as_object(F.get("elements", first_object_index), map_type)
        ).alias("response_keys"),
        get_sorted_keys(
            variants.extract("document", ".repeatable_sections[0]", map_type)
        ).alias("section_keys"),
        get_array_size(".repeatable_sections[0].responses").alias(
            "first_section_responses"
        ),
    )


def count_labels(responses: DataFrame) -> DataFrame:
    """Count rows, repeat-group rows and distinct submissions per form and trimmed label."""
    return _group_by_field(responses).agg(
        F.count("*").alias("response_count"),
        F.count("multi_key").alias("grouped_count"),
        F.count_distinct("submission_id").alias("submission_count"),
    )


def estimate_field_cardinality(responses: DataFrame) -> DataFrame:
    """Estimate distinct answers and submissions per field using fixed-size HyperLogLog sketches."""

    def estimate_distinct(value: Column | str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(value, _SKETCH_BITS))

    # Hash the values first because the sketch ignores empty strings.
    answer_hash = F.when(F.col("value_text").isNotNull(), F.xxhash64("value_text"))
    return _group_by_field(responses).agg(
        F.count("*").alias("response_count"),
        estimate_distinct(answer_hash).alias("distinct_values"),
        estimate_distinct("submission_id").alias("distinct_submissions"),
    )


def profile_repeat_groups(responses: DataFrame) -> DataFrame:
    """Count each submission's header and detail rows, and list its group keys in natural sort order."""
    group_key = F.col("multi_key")
    row_count = F.col("count")
    group_keys = F.col("group_keys")

    def numeric_sort_key(digits: Column) -> Column:
        significant_digits = F.regexp_replace(digits, "^0+", "")
        return F.struct(
            F.length(significant_digits).alias("length"),
            significant_digits.alias("digits"),
            digits.alias("key"),
        )

    all_numeric = F.forall(group_keys, lambda key: key.rlike(r"^[0-9]+\z"))
    sorted_keys = F.when(
        all_numeric, F.sort_array(F.transform(group_keys, numeric_sort_key))["key"]
    ).otherwise(F.sort_array(group_keys))
    return (
        responses.groupBy("submission_id", group_key)
        .count()
        .groupBy("submission_id")
        .agg(
            F.sum(row_count).alias("response_count"),
            F.sum(F.when(group_key.isNull(), row_count).otherwise(0)).alias(
                "header_rows"
            ),
            F.sum(F.when(group_key.isNull(), 0).otherwise(row_count)).alias(
                "detail_rows"
            ),
            F.count(group_key).alias("group_count"),
            F.collect_list(group_key).alias("group_keys"),
        )
        .withColumn("group_keys", sorted_keys)
    )


def find_date_conflicts(responses: DataFrame) -> DataFrame:
    """Find each form's date strings that the loaders parse differently. Strings are deduplicated before parsing."""
    text = F.col("value_text")
    parsed_dates = F.col("readings")
    date_strings_df = (
        responses.filter(parsing.looks_like_date(text))
        .groupBy("form_id", trim(text).alias("date_text"))
        .agg(F.count("*").alias("response_count"))
    )
    parsed_dates_expr = F.array(
        *(
            parsing.parse_date(F.col("date_text"), patterns)
            for patterns in DATE_FORMATS_BY_LOADER.values()
        )
    )
    return (
        with_column_no_pushdown(date_strings_df, "readings", parsed_dates_expr)
        .filter(F.size(F.array_distinct(parsed_dates)) > 1)
        .select(
            "form_id",
            "date_text",
            *(
                parsed_dates[index].alias(name)
                for index, name in enumerate(DATE_FORMATS_BY_LOADER)
            ),
            (F.array_min(parsed_dates) != F.array_max(parsed_dates)).alias("ambiguous"),
            "response_count",
        )
    )


def count_parse_failures(responses: DataFrame) -> DataFrame:
    """Count blank answers and parse failures per typed field, under both lenient and strict rules."""
    field_type = F.col("field_type")
    text = F.col("value_text")

    def count_failures(number_text: Column, date_formats: Sequence[str]) -> Column:
        return F.count_if(
            F.when(is_blank(text), False)
            .when(
                field_type == DATE_TYPE, parsing.parse_date(text, date_formats).isNull()
            )
            .when(field_type == TIME_TYPE, parsing.parse_time(text).isNull())
            .otherwise(parsing.parse_decimal(number_text).isNull())
        )

    return _group_by_field(
        responses.filter(field_type.isin(*NUMBER_TYPES, DATE_TYPE, TIME_TYPE)),
        field_type,
    ).agg(
        F.count("*").alias("response_count"),
        F.count_if(is_blank(text)).alias("blank_count"),
        count_failures(parsing.remove_commas(text), parsing.INTAKE_DATE_FORMATS).alias(
            "lenient_failures"
        ),
        count_failures(text, parsing.DRUM_DATE_FORMATS).alias("strict_failures"),
    )


def profile_load_delays(headers: DataFrame) -> DataFrame:
    """Profile the latency from submission creation to staging for each form."""
    delay = F.col("delay")
    delays = headers.select(
        "form_id", seconds_between("created_at_utc", "loaded_at_utc").alias("delay")
    ).dropna()
    return delays.groupBy("form_id").agg(
        F.count("*").alias("submission_count"),
        *(
            F.count_if(delay > hours * 3600).alias(f"over_{hours}_hours")
            for hours in (6, 24)
        ),
        *_approx_quantiles(delay, p50_seconds=0.5, p95_seconds=0.95, p99_seconds=0.99),
    )


def profile_intake_distribution(loads: DataFrame) -> DataFrame:
    """Compute the monthly range and quantiles of net weight, rotten percentage, Brix and pH."""
    measure_columns = [
        intake.NET_WEIGHT_COL,
        intake.ROTTEN_PCT_COL,
        intake.BRIX_COL,
        intake.PH_COL,
    ]
    unpivoted_df = intake.filter_dated_loads(loads).unpivot(
        "intake_month", measure_columns, "measure", "value"
    )
    return (
        unpivoted_df.filter(F.col("value").isNotNull())
        .groupBy("intake_month", "measure")
        .agg(
            F.count("*").alias("value_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            *_approx_quantiles(F.col("value"), p05=0.05, p50=0.5, p95=0.95),
        )
    )


def _group_by_field(responses: DataFrame, *extra_keys: Column) -> GroupedData:
    return responses.groupBy(
        "form_id", trim_to_empty("label").alias("label"), *extra_keys
    )


def _approx_quantiles(value: Column, **probabilities: float) -> list[Column]:
    estimates = F.percentile_approx(
        value, list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]
