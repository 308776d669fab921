"""Test the models for holdout accuracy, edge-case inputs and label leakage."""

import math
from datetime import date
from statistics import fmean

import pytest

from passata.plans.estimates import field_type_inference, missing_load_value_model
from passata.sources.warehouse import Warehouse
from tests.support import assert_rows_equal, collect_rows, utc

VALUE_COLUMN = "usd_total_value"


def is_training_load(load):
    return (
        bool(load["intake_date"])
        and load["intake_date"] < date(2026, 3, 1)
        and load[VALUE_COLUMN] is not None
    )


def is_training_response(row):
    return (
        bool(row["loaded_at_utc"])
        and row["loaded_at_utc"] < utc(2026, 3, 1)
        and row["field_type"] is not None
    )


def test_non_training_loads_get_finite_non_negative_predictions(spark, data):
    predictions = missing_load_value_model(spark, data.folder)
    loads = data["intake_facts"]
    assert_rows_equal(
        predictions.drop("predicted_value_usd"),
        (load for load in loads if not is_training_load(load)),
    )
    assert all(
        0 <= row["predicted_value_usd"] < math.inf for row in collect_rows(predictions)
    )


def test_load_value_model_beats_training_mean_baseline(spark, history, output):
    holdout_rows = collect_rows(
        missing_load_value_model(spark, history.folder, output).dropna(
            subset=VALUE_COLUMN
        )
    )
    training_mean = fmean(
        load[VALUE_COLUMN] for load in history["intake_facts"] if is_training_load(load)
    )
    model_mae = fmean(
        abs(row[VALUE_COLUMN] - row["predicted_value_usd"]) for row in holdout_rows
    )
    baseline_mae = fmean(abs(row[VALUE_COLUMN] - training_mean) for row in holdout_rows)
    assert model_mae < baseline_mae / 4
    metrics = {
        "held_out_rows": len(holdout_rows),
        "mean_absolute_error": model_mae,
        "error_of_training_mean": baseline_mae,
    }
    assert_rows_equal(
        Warehouse(spark, history.folder, output)
        .read("load_value_errors")
        .drop("method"),
        [metrics],
    )


@pytest.mark.parametrize(
    ("weights", "method", "value"),
    [((100, 200, 400), "regression", 150), ((), "median", 0)],
)
def test_small_training_set_uses_regression_and_empty_set_uses_median(
    spark, landing, output, weights, method, value
):
    def make_load(weight, total_value):
        return {
            "intake_date": date(2026, 1, 1),
            "weighbridge_net_weight_kg": weight,
            "price_per_kg": 0.5,
            VALUE_COLUMN: total_value,
        }

    landing.land(
        intake_facts=[
            *(make_load(weight, weight / 2) for weight in weights),
            make_load(300, None),
        ]
    )
    (prediction,) = collect_rows(
        missing_load_value_model(spark, landing.folder, output)
    )
    assert prediction["predicted_value_usd"] == pytest.approx(value, abs=0.01)
    assert (
        Warehouse(spark, landing.folder, output)
        .read("load_value_errors")
        .first()
        .method
        == method
    )


def test_holdout_values_do_not_leak_into_predictions(spark, small, landing):
    landing.land(
        intake_facts=[
            (
                {**load, VALUE_COLUMN: 1e6}
                if load[VALUE_COLUMN] and not is_training_load(load)
                else load
            )
            for load in small["intake_facts"]
        ]
    )
    expected = collect_rows(missing_load_value_model(spark, small.folder))
    assert_rows_equal(
        missing_load_value_model(spark, landing.folder).drop(VALUE_COLUMN), expected
    )


def test_non_training_responses_get_a_type_seen_in_training(spark, data):
    predictions = field_type_inference(spark, data.folder)
    responses = data["staged_responses"]
    assert_rows_equal(
        predictions.drop("predicted_type"),
        (row for row in responses if not is_training_response(row)),
    )
    training_types = {
        row["field_type"] for row in responses if is_training_response(row)
    }
    assert {
        row["predicted_type"] for row in collect_rows(predictions)
    } <= training_types


def test_field_type_holdout_accuracy_exceeds_threshold(spark, history, output):
    holdout_rows = collect_rows(
        field_type_inference(spark, history.folder, output).dropna(subset="field_type")
    )
    accuracy = fmean(row["field_type"] == row["predicted_type"] for row in holdout_rows)
    assert accuracy > 0.95
    metrics_df = Warehouse(spark, history.folder, output).read("field_type_accuracy")
    assert_rows_equal(
        metrics_df, [{"held_out_rows": len(holdout_rows), "accuracy": accuracy}]
    )


def test_holdout_types_do_not_leak_into_predictions(spark, small, landing):
    landing.land(
        staged_responses=[
            (
                {**row, "field_type": "Other"}
                if row["field_type"] and not is_training_response(row)
                else row
            )
            for row in small["staged_responses"]
        ]
    )
    expected = collect_rows(field_type_inference(spark, small.folder))
    assert_rows_equal(
        field_type_inference(spark, landing.folder).drop("field_type"), expected
    )
