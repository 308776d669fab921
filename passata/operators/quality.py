"""Data quality checks for the wide tables: reconciliation with staging and internal consistency."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passata.functions.text import is_blank, trim_to_empty, trim_to_null
from passata.operators import drums, facts
from passata.operators.drums import DRUM_KEY
from passata.operators.joins import semi_join, join_lookup
from passata.operators.pivot import get_field_labels
from passata.operators.registry import (
    DRUM_AREA,
    INTAKE_AREA,
    SHIFT_AREA,
    filter_by_area,
)

_SHIFT_TOTAL_LABELS = [*facts.SHIFT_REPORT_AMOUNTS.values(), facts.STOP_REASON]

# Labels mapped to fact columns, keyed by (process area, inside a repeat group).
KNOWN_LABELS = {
    (INTAKE_AREA, False): get_field_labels(facts.INTAKE_FIELDS),
    (DRUM_AREA, False): get_field_labels(drums.SHIFT_FIELDS),
    (DRUM_AREA, True): get_field_labels(drums.DRUM_FIELDS),
    (SHIFT_AREA, False): [
        *get_field_labels(facts.SHIFT_REPORT_FIELDS),
        *_SHIFT_TOTAL_LABELS,
    ],
    (SHIFT_AREA, True): _SHIFT_TOTAL_LABELS,
}
_AREAS = (INTAKE_AREA, DRUM_AREA, SHIFT_AREA)

# Fuzzy match threshold: at most one edit per this many characters of the known label, ignoring case.
_CHARACTERS_PER_EDIT = 6


def detect_drum_drift(
    expected_df: DataFrame, stored_df: DataFrame, headers: DataFrame
) -> DataFrame:
    """Return the drums whose stored and rebuilt rows differ, for the submissions in ``headers``."""
    value_columns = [name for name in expected_df.columns if name not in DRUM_KEY]
    expected, stored = F.col("built"), F.col("stored")

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(*DRUM_KEY, F.struct(*value_columns).alias(name))

    joined_df = pack_values(expected_df, "built").join(
        pack_values(
            semi_join(stored_df, headers, "submission_id", unique=True), "stored"
        ),
        list(DRUM_KEY),
        "full",
    )
    both_present = stored.isNotNull() & expected.isNotNull()
    return joined_df.filter(~stored.eqNullSafe(expected)).select(
        *DRUM_KEY,
        F.when(stored.isNull(), "missing")
        .when(expected.isNull(), "orphaned")
        .otherwise("outdated")
        .alias("drift"),
        _get_matching_condition_names(
            {
                name: both_present & ~stored[name].eqNullSafe(expected[name])
                for name in value_columns
            }
        ).alias("changed_columns"),
        (
            F.zeroifnull(stored["content_weight"])
            - F.zeroifnull(expected["content_weight"])
        ).alias("overstated_content_kg"),
    )


def find_suspect_drums(stored_df: DataFrame, tolerance_kg: float) -> DataFrame:
    """Return the drums that fail a check, with their ``issues``. Barcodes are trimmed and compared case-insensitively."""
    normalized_df = stored_df.withColumn("code", F.upper(trim_to_null("barcode")))
    duplicate_barcodes_df = (
        normalized_df.dropna(subset="code")
        .groupBy("code")
        .count()
        .filter(F.col("count") > 1)
    )
    weight_columns = ("packaging_weight", "content_weight", "gross_weight")
    # Weights have at most gram precision, so round off the floating-point noise.
    weight_diff = F.round(
        F.col("gross_weight") - F.col("packaging_weight") - F.col("content_weight"), 6
    )
    issues = {
        "weights_do_not_add_up": F.abs(weight_diff) > tolerance_kg,
        "weight_not_positive": F.least(*weight_columns) <= 0,
        "barcode_reused": F.col("count").isNotNull(),
    }
    return (
        join_lookup(normalized_df, duplicate_barcodes_df, ["code"])
        .select(
            *DRUM_KEY,
            "start_date",
            "barcode",
            *weight_columns,
            weight_diff.alias("unexplained_kg"),
            _get_matching_condition_names(issues).alias("issues"),
        )
        .filter(F.size("issues") > 0)
    )


def find_unmapped_labels(responses: DataFrame, registry: DataFrame) -> DataFrame:
    """Find the trimmed labels whose answers each area's fact schema drops, inside and outside repeat groups.

    A known label in the wrong repeat-group scope is reported as its own ``likely_label``.
    """
    label = F.col("label")
    area = F.col("process_area")
    in_group = F.col("in_group")
    label_keys = trim_to_empty(label).alias("label"), (~is_blank("multi_key")).alias(
        "in_group"
    )
    answer_counts_df = (
        responses.filter(~is_blank("value_text"))
        .groupBy("form_id", *label_keys)
        .count()
    )
    form_areas_df = filter_by_area(registry, *_AREAS).select("form_id", area).distinct()

    def is_mapped(area_name: str, is_grouped: bool) -> Column:
        return F.when(
            (area == area_name) & (in_group == is_grouped),
            label.isin(KNOWN_LABELS[area_name, is_grouped]),
        )

    def suggest_label(area_name: str) -> Column:
        return F.when(
            area == area_name,
            _find_closest_label(
                label,
                KNOWN_LABELS[area_name, False]
                + KNOWN_LABELS.get((area_name, True), []),
            ),
        )

    return (
        join_lookup(answer_counts_df, form_areas_df, ["form_id"], "inner")
        .filter(
            ~F.coalesce(*(is_mapped(*scope) for scope in KNOWN_LABELS), F.lit(False))
        )
        .groupBy(area, label, in_group)
        .agg(F.count("*").alias("form_count"), F.sum("count").alias("ignored_answers"))
        .withColumn("likely_label", F.coalesce(*map(suggest_label, _AREAS)))
    )


def _find_closest_label(label: Column, known_labels: Sequence[str]) -> Column:
    def score_candidate(candidate: Column) -> Column:
        edit_distance = F.levenshtein(F.lower(label), F.lower(candidate))
        within_threshold = edit_distance * _CHARACTERS_PER_EDIT <= F.length(candidate)
        return F.when(
            within_threshold,
            F.struct(edit_distance.alias("edits"), candidate.alias("label")),
        )

    return F.array_min(F.transform(F.lit(list(known_labels)), score_candidate))["label"]


def _get_matching_condition_names(conditions: dict[str, Column]) -> Column:
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
