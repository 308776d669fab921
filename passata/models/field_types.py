"""Infer the type of a field from its form, its label and the shape of its value.

The model is a majority vote with backoff. A response gets the most frequent type among the training
rows that match it most closely, so an unseen form falls back to the label, and an unseen label to the
shape. Training and prediction use only aggregations and joins, so label cardinality can be unbounded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passata.functions.text import trim_to_empty
from passata.operators.joins import join_lookup
from passata.scratch import materialize

# Fallback type when there is no training data.
DEFAULT_FIELD_TYPE = "Text"

_CONTEXT_COLUMNS = ("form_key", "label_key", "shape")
_BACKOFF_LEVELS = (
    _CONTEXT_COLUMNS,
    ("form_key", "label_key"),
    ("label_key", "shape"),
    ("label_key",),
    ("shape",),
    (),
)

# Regexes that classify the shape of a trimmed value; the first match wins.
_SHAPE_PATTERNS = {
    "blank": r"\z",
    "flag": r"(?i:true|false)\z",
    "integer": r"[+-]?\d++\z",
    "number": r"[+-]?[\d,]*+\.?\d++\z",
    "date": r"\d{1,4}[-/]\d{1,2}[-/]\d{1,4}\z",
    "time": r"\d{1,2}:\d{1,2}",
    "list": r"\[",
    "object": r"\{",
    "code": r"\p{L}++-?\d",
}


def infer_types(responses: DataFrame, is_training: Column) -> DataFrame:
    """Return the responses outside the training set, with a ``predicted_type`` column added.

    ``is_training`` must never be null. The ``field_type`` of non-training rows is not used for prediction.
    """
    context_df = _with_context(responses)
    counts_df = materialize(
        context_df.groupBy(
            *_CONTEXT_COLUMNS, F.when(is_training, F.col("field_type")).alias("vote")
        ).count()
    )
    candidates_df = _explode_backoff_levels(counts_df)
    majority_types_df = (
        candidates_df.filter(F.col("vote").isNotNull())
        .groupBy("level", "match", "vote")
        .agg(F.sum("count").alias("votes"))
        .groupBy("level", "match")
        .agg(
            F.min_by("vote", F.struct(-F.col("votes"), "vote")).alias("predicted_type")
        )
    )
    predictions_df = materialize(
        join_lookup(
            candidates_df.filter(F.col("vote").isNull()),
            majority_types_df,
            ["level", "match"],
            "inner",
        )
        .groupBy(*_CONTEXT_COLUMNS)
        .agg(F.min_by("predicted_type", "level").alias("predicted_type"))
    )
    result_df = join_lookup(
        context_df.filter(~is_training), predictions_df, _CONTEXT_COLUMNS
    )
    return result_df.select(*responses.columns, "predicted_type").fillna(
        {"predicted_type": DEFAULT_FIELD_TYPE}
    )


def _with_context(responses: DataFrame) -> DataFrame:
    value = F.col("trimmed_value")
    shapes = (
        F.when(value.rlike(f"^{pattern}"), shape)
        for shape, pattern in _SHAPE_PATTERNS.items()
    )
    return responses.withColumn(
        "trimmed_value", trim_to_empty("value_text")
    ).withColumns(
        {
            "form_key": F.col("form_id").cast("string"),
            "label_key": F.lower(trim_to_empty("label")),
            "shape": F.coalesce(*shapes, F.lit("words")),
        }
    )


def _explode_backoff_levels(contexts: DataFrame) -> DataFrame:
    """Explode each context into one row per backoff ``level``, with that level's join key in ``match``."""
    join_keys = F.array(*(F.array(*key_columns) for key_columns in _BACKOFF_LEVELS))
    return contexts.select("*", F.posexplode(join_keys).alias("level", "match"))
