"""Estimate the value of a delivered load from its weights, price and quality.

A load's value is roughly usable weight times price, so a linear regression on that product and its
interactions with rot and quality fits in one pass. Most of the logic is input cleaning: weights are
sometimes missing, negative or entered with an extra digit.
"""

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passata.operators.intake import (
    BRIX_COL,
    NET_WEIGHT_COL,
    PH_COL,
    PRICE_COL,
    ROTTEN_WEIGHT_COL,
    ROTTEN_PCT_COL,
    TOTAL_VALUE_COL,
)

# Exclusive bounds for each column. Values outside them are treated as data entry errors.
_VALID_RANGES = {
    NET_WEIGHT_COL: (0, 1e7),
    PRICE_COL: (0, 1e4),
    ROTTEN_PCT_COL: (-1e-9, 100),
    BRIX_COL: (0, 100),
    PH_COL: (0, 14),
}
# Two estimates of the same quantity are a mismatch if they differ by more than this factor.
_MISMATCH_THRESHOLD = 3


@dataclass(frozen=True)
class LoadValueModel:
    """A linear model with one weight per feature, plus the training medians used to impute missing inputs."""

    medians: dict[str, float]
    weights: tuple[float, ...]
    intercept: float
    # Number of loads used in the regression. If 0, the weights are 0 and the intercept is the median value.
    regression_rows: int

    @classmethod
    def fit(cls, loads: DataFrame) -> "LoadValueModel":
        """Fit the model on loads with a known value. No minimum number of rows is required."""
        medians = _compute_medians(
            loads,
            {
                **{name: _null_if_out_of_range(name) for name in _VALID_RANGES},
                TOTAL_VALUE_COL: F.col(TOTAL_VALUE_COL),
            },
        )
        features = _build_features(medians)
        examples_df = loads.select(
            TOTAL_VALUE_COL,
            *(feature.alias(name) for name, feature in features.items()),
        )
        # Least squares is sensitive to outliers, so drop rows whose errors could not be corrected.
        paid_ratio = F.try_divide(F.col(TOTAL_VALUE_COL), F.col("list_value"))
        median_ratio = _compute_medians(examples_df, {"share": paid_ratio})["share"]
        inliers_df = examples_df.filter(
            paid_ratio.between(
                median_ratio / _MISMATCH_THRESHOLD, median_ratio * _MISMATCH_THRESHOLD
            )
        )
        num_rows = inliers_df.count()
        if not num_rows:
            return cls(
                medians, (0.0,) * len(features), medians[TOTAL_VALUE_COL], num_rows
            )
        training_df = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(inliers_df)
        model = LinearRegression(
            labelCol=TOTAL_VALUE_COL, solver="normal", regParam=1e-6
        ).fit(training_df)
        return cls(
            medians, tuple(map(float, model.coefficients)), model.intercept, num_rows
        )

    def prediction(self) -> Column:
        """Return the predicted value as a column that is finite, non-negative and never null."""
        feature_weights = zip(
            _build_features(self.medians).values(), self.weights, strict=True
        )
        return F.greatest(
            sum(feature * weight for feature, weight in feature_weights)
            + self.intercept,
            F.lit(0.0),
        )


def _null_if_out_of_range(name: str, value: Column | None = None) -> Column:
    low, high = _VALID_RANGES[name]
    value = F.col(name) if value is None else value
    return F.when((value > low) & (value < high), value)


def _compute_medians(df: DataFrame, columns: dict[str, Column]) -> dict[str, float]:
    medians = (
        F.zeroifnull(F.percentile_approx(column, 0.5)).alias(name)
        for name, column in columns.items()
    )
    return df.agg(*medians).first().asDict()


def _build_features(medians: dict[str, float]) -> dict[str, Column]:
    def impute(name: str) -> Column:
        return F.coalesce(_null_if_out_of_range(name), F.lit(medians[name]))

    # Cross-check the recorded net weight against the one implied by the rotten weight and its percentage.
    recorded_weight = _null_if_out_of_range(NET_WEIGHT_COL, F.abs(NET_WEIGHT_COL))
    implied_weight = _null_if_out_of_range(
        NET_WEIGHT_COL,
        F.try_divide(F.col(ROTTEN_WEIGHT_COL) * 100, F.col(ROTTEN_PCT_COL)),
    )
    is_mismatch = (recorded_weight > implied_weight * _MISMATCH_THRESHOLD) | (
        implied_weight > recorded_weight * _MISMATCH_THRESHOLD
    )
    net_weight = F.coalesce(
        F.when(is_mismatch, implied_weight),
        recorded_weight,
        implied_weight,
        F.lit(medians[NET_WEIGHT_COL]),
    )
    list_value = net_weight * impute(PRICE_COL)
    interactions = {
        f"by_{name}": list_value * (impute(name) - medians[name])
        for name in (ROTTEN_PCT_COL, BRIX_COL, PH_COL)
    }
    return {"list_value": list_value, **interactions}
