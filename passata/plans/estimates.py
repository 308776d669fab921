"""Jobs that train on earlier rows to impute missing values and evaluate on later, held-out rows."""

import logging
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passata.functions.utc import timestamp_literal
from passata.models.field_types import infer_types
from passata.models.load_value import LoadValueModel
from passata.operators.intake import TOTAL_VALUE_COL
from passata.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TRAINING_END = datetime(2026, 3, 1, tzinfo=UTC)


def missing_load_value_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    train_before: date = TRAINING_END.date()
) -> DataFrame:
    """Write ``load_value_estimates`` for loads that lack a value or arrived after the training period."""
    tables = Warehouse(spark, input_dir, output_dir)
    loads = tables.read("intake_facts")
    total_value = F.col(TOTAL_VALUE_COL)
    is_training = (F.col("intake_date") < F.lit(train_before)) & total_value.isNotNull()
    training_df = loads.filter(is_training)
    model = LoadValueModel.fit(training_df)
    prediction = model.prediction().alias("predicted_value_usd")
    scoring_df = loads.filter(~is_training.eqNullSafe(True))
    estimates = tables.replace(
        "load_value_estimates",
        scoring_df.select("submission_id", "intake_date", TOTAL_VALUE_COL, prediction),
    )
    _write_and_log_scores(
        tables,
        "load_value_errors",
        estimates.withColumn(
            "training_mean", training_df.agg(F.avg(TOTAL_VALUE_COL)).scalar()
        ).agg(
            F.count(TOTAL_VALUE_COL).alias("held_out_rows"),
            F.avg(F.abs(total_value - F.col("predicted_value_usd"))).alias(
                "mean_absolute_error"
            ),
            F.avg(F.abs(total_value - F.col("training_mean"))).alias(
                "error_of_training_mean"
            ),
            F.lit("regression" if model.regression_rows else "median").alias("method"),
        ),
    )
    return estimates


def field_type_inference(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    train_before: datetime = TRAINING_END
) -> DataFrame:
    """Write ``field_type_estimates`` for responses that lack a type or were loaded after the training period."""
    tables = Warehouse(spark, input_dir, output_dir)
    field_type = F.col("field_type")
    is_training = (
        field_type.isNotNull()
        & (F.col("loaded_at_utc") < timestamp_literal(train_before))
    ).eqNullSafe(True)
    predictions = infer_types(tables.read("staged_responses"), is_training)
    estimates = tables.replace(
        "field_type_estimates",
        predictions.select(
            "response_id", "submission_id", "label", field_type, "predicted_type"
        ),
    )
    accuracy = F.avg((field_type == F.col("predicted_type")).cast("int")).alias(
        "accuracy"
    )
    _write_and_log_scores(
        tables,
        "field_type_accuracy",
        estimates.agg(F.count(field_type).alias("held_out_rows"), accuracy),
    )
    return estimates


def _write_and_log_scores(
    tables: Warehouse, table_name: str, scores: DataFrame
) -> None:
    log.info("%s: %s", table_name, tables.replace(table_name, scores).first().asDict())
