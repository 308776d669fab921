"""Data quality checks on landed and staged data that explain why rows would be dropped, truncated or duplicated."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passata.functions.variants import is_valid_id, valid_id_or_null
from passata.operators.dedupe import max_row_struct, keep_max_per_key
from passata.operators.joins import semi_join, join_lookup
from passata.sources.details import FETCH_ORDER

# Maximum lengths, in characters, of the response columns in the databases that staging is copied to.
INTAKE_LIMITS = {"field_type": 100, "label": 500, "export_label": 500, "multi_key": 200}
SHIFT_LIMITS = {
    "field_type": 255,
    "label": 1000,
    "export_label": 1000,
    "multi_key": 500,
}

_RESPONSE_KEY = ("submission_id", "response_ordinal", "response_id")


def overlong_fields(responses: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Return one row per response and field that exceeds its length limit."""
    lengths = responses.select(
        *_RESPONSE_KEY, *(F.length(name).alias(name) for name in limits)
    )
    return (
        lengths.filter(
            reduce(or_, (F.col(name) > limit for name, limit in limits.items()))
        )
        .unpivot(_RESPONSE_KEY, list(limits), "field_name", "field_length")
        .withColumn("length_limit", _field_length_limit(limits))
        .filter(F.col("field_length") > F.col("length_limit"))
        .select(
            "submission_id",
            "response_ordinal",
            "field_name",
            "response_id",
            "field_length",
            "length_limit",
        )
    )


def exceeds_limits(limits: Mapping[str, int]) -> Column:
    """Return whether a row from :func:`overlong_fields` also exceeds another set of ``limits``."""
    return F.col("field_length") > _field_length_limit(limits)


def _field_length_limit(limits: Mapping[str, int]) -> Column:
    return F.coalesce(
        *(F.when(F.col("field_name") == name, limit) for name, limit in limits.items())
    )


def check_required_keys(list_entries: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per key required by staging, with the number of failing rows and a sample."""
    list_checks = {
        "list_id": ~is_valid_id("submission_id"),
        "list_form": ~is_valid_id("form_id"),
        "list_created_at": F.col("created_at_utc").isNull(),
    }
    response_checks = {
        "response_id": ~is_valid_id("response_id"),
        "response_form": ~is_valid_id("form_id"),
    }
    return _run_checks(list_entries, list_checks).unionByName(
        _run_checks(responses, response_checks)
    )


def _run_checks(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    results = (
        F.struct(
            F.lit(name).alias("check_name"),
            F.count("*").alias("checked_rows"),
            F.count_if(is_invalid).alias("bad_rows"),
            (F.count_if(is_invalid) == 0).alias("passed"),
            F.min(F.when(is_invalid, F.col("element").try_cast("string"))).alias(
                "sample_json"
            ),
        )
        for name, is_invalid in checks.items()
    )
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def detail_form_first(listed: Column | str, detailed: Column | str) -> Column:
    """Return the detail's form id if it is valid, falling back to the list's."""
    return F.coalesce(valid_id_or_null(detailed), listed)


def list_form_first(listed: Column | str, detailed: Column | str) -> Column:
    """Return the list's form id, or the detail's if that is null. Return null if the chosen id is invalid."""
    return valid_id_or_null(F.coalesce(listed, detailed))


def compare_form_sources(listed: DataFrame, details: DataFrame) -> DataFrame:
    """Return each listed submission's list and detail form ids, and the id chosen by each precedence order."""
    list_form_id = F.col("list_form_id")
    detail_form_id = F.col("detail_form_id")
    joined = listed.select(
        "submission_id", F.col("form_id").alias("list_form_id")
    ).join(
        details.select("submission_id", F.col("form_id").alias("detail_form_id")),
        "submission_id",
        "left",
    )
    return joined.withColumns(
        {
            "detail_first_form_id": valid_id_or_null(
                detail_form_first(list_form_id, detail_form_id)
            ),
            "list_first_form_id": list_form_first(list_form_id, detail_form_id),
            "forms_differ": is_valid_id(list_form_id)
            & is_valid_id(detail_form_id)
            & (list_form_id != detail_form_id),
        }
    )


def with_recovered_flag(
    invalid_fetches: DataFrame, valid_fetches: DataFrame
) -> DataFrame:
    """Add ``recovered`` to invalid fetches: whether the same submission has a later valid fetch."""
    latest_valid = valid_fetches.groupBy("submission_id").agg(
        max_row_struct(FETCH_ORDER).alias("latest_sound")
    )
    recovered = F.coalesce(F.col("latest_sound") > F.struct(*FETCH_ORDER), F.lit(False))
    return join_lookup(invalid_fetches, latest_valid, ["submission_id"]).select(
        *invalid_fetches.columns, recovered.alias("recovered")
    )


def find_missing_details(listed: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the listed submissions that have no usable fetch, with their attempt count and last attempt."""
    attempts = (
        fetches.select("submission_id", *FETCH_ORDER, "http_status", "is_usable")
        .distinct()
        .groupBy("submission_id")
        .agg(
            F.count("*").alias("attempts"),
            F.bool_or("is_usable").alias("arrived"),
            max_row_struct(FETCH_ORDER, ["http_status"]).alias("last"),
        )
    )
    return (
        listed.join(attempts, "submission_id", "left")
        .filter(~F.col("arrived").eqNullSafe(True))
        .select(
            "submission_id",
            "form_id",
            "created_at_utc",
            F.zeroifnull("attempts").alias("attempts"),
            F.col("last.fetched_at_utc").alias("last_attempt_at"),
            F.col("last.http_status").alias("last_http_status"),
        )
    )


def with_watermark_hold(queue: DataFrame) -> DataFrame:
    """Add ``hold_watermark_at``: the earliest creation time among the form's pending submissions."""
    holds = queue.groupBy("form_id").agg(
        F.min("created_at_utc").alias("hold_watermark_at")
    )
    return join_lookup(queue, holds, ["form_id"]).select(
        *queue.columns, "hold_watermark_at"
    )


def diff_responses(landed: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the responses added, removed or changed in the ``landed`` submissions relative to ``staged``.

    ``landed`` has at least one row per detail, so a detail without responses marks all its staged responses as removed.
    """
    keys = ["submission_id", "response_id"]
    old_responses = keep_max_per_key(
        semi_join(staged, landed, "submission_id"),
        keys,
        ["loaded_at_utc", "response_ordinal", "value_text"],
    )
    new_responses = keep_max_per_key(
        landed.filter(is_valid_id("response_id")), keys, ["response_ordinal"]
    )

    def select_diff_columns(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            *keys,
            F.col("value_text").alias(f"{side}_value"),
            F.lit(True).alias(f"in_{side}"),
        )

    change_type = (
        F.when(F.col("in_old").isNull(), "ADDED")
        .when(F.col("in_new").isNull(), "REMOVED")
        .when(~F.col("old_value").eqNullSafe(F.col("new_value")), "CHANGED")
    )
    return (
        select_diff_columns(old_responses, "old")
        .join(select_diff_columns(new_responses, "new"), keys, "full")
        .select(*keys, change_type.alias("change_type"), "old_value", "new_value")
        .filter(F.col("change_type").isNotNull())
    )


def find_staging_issues(headers: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row per submission and type of inconsistency between its staged header and responses."""
    header_forms = headers.select("submission_id", "form_id")
    response_counts = responses.groupBy("submission_id").agg(
        F.count("*").alias("response_rows"),
        F.count_distinct("response_id").alias("distinct_ids"),
    )
    counts_by_form = responses.groupBy("submission_id", "form_id").agg(
        F.count("*").alias("own_form_rows")
    )
    headers_with_counts = header_forms.join(
        counts_by_form, ["submission_id", "form_id"], "left"
    ).withColumn("has_header", F.lit(True))
    joined = headers_with_counts.join(response_counts, "submission_id", "full").fillna(
        0, ["response_rows", "distinct_ids", "own_form_rows"]
    )

    row_count = F.col("response_rows")
    form_id = F.col("form_id")
    mismatch_count = row_count - F.col("own_form_rows")
    duplicate_count = row_count - F.col("distinct_ids")
    affected_rows = {
        "no_header": F.when(F.col("has_header").isNull(), row_count),
        "no_responses": F.when(row_count == 0, row_count),
        "null_form": F.when(F.col("has_header") & form_id.isNull(), row_count),
        "other_form": F.when(
            form_id.isNotNull() & (mismatch_count > 0), mismatch_count
        ),
        "repeated_response": F.when(duplicate_count > 0, duplicate_count),
    }
    return (
        joined.withColumns(affected_rows)
        .unpivot(
            ["submission_id", "form_id", "response_rows"],
            list(affected_rows),
            "issue",
            "affected_rows",
        )
        .filter(F.col("affected_rows").isNotNull())
        .select(
            "submission_id",
            "issue",
            form_id.alias("header_form_id"),
            "response_rows",
            "affected_rows",
        )
    )
