"""Forecast each company's trading volume one week ahead."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weeklymart.operators.series import (
    COMPANY_WEEK,
    has_consecutive_prior_weeks,
    company_week_window,
    lag_in_series,
)
from weeklymart.sources.scratch import materialize

LAGS = 4
TRAIN_BEFORE = date(2024, 1, 1)


def forecast_log_volumes(
    volumes: DataFrame, train_before: date = TRAIN_BEFORE
) -> DataFrame:
    """Forecast log volume for each week from `train_before` onward that directly follows four weeks with volumes.

    A single linear model, fitted on all eligible earlier weeks, predicts the change in log volume from four lags and
    the company's expanding mean. Without training data it predicts no change.
    """
    history = {
        f"lag_{lag}": lag_in_series("log_volume", lag) for lag in range(2, LAGS + 1)
    }
    history["mean_so_far"] = F.avg("log_volume").over(
        company_week_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    examples = materialize(
        volumes.select(*COMPANY_WEEK, F.ln("stock_volume").alias("log_volume"))
        .withColumns(
            {
                "previous_log_volume": lag_in_series("log_volume"),
                **history,
                "is_example": has_consecutive_prior_weeks(LAGS),
            }
        )
        .filter(F.col("is_example")),
        "volume-examples",
    )

    # Features and target are relative to the previous week, so that one model fits companies of every size.
    prev_log_volume = F.col("previous_log_volume")
    is_training = F.col("week_start") < train_before
    features = [F.lit(1.0), *(F.col(name) - prev_log_volume for name in history)]
    weights = _fit_least_squares(
        examples.filter(is_training), features, F.col("log_volume") - prev_log_volume
    )
    forecast = prev_log_volume + sum(
        weight * feature for weight, feature in zip(weights, features, strict=True)
    )
    test_examples = examples.filter(~is_training)
    return test_examples.select(
        *COMPANY_WEEK,
        "log_volume",
        prev_log_volume,
        forecast.alias("predicted_log_volume"),
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the RMSE of the forecast and of a naive baseline that repeats the previous week."""
    return forecasts.agg(
        F.count("*").alias("forecasts"),
        _rmse("predicted_log_volume").alias("forecast_error"),
        _rmse("previous_log_volume").alias("last_week_error"),
    )


def _rmse(forecast_col: str) -> Column:
    return F.sqrt(F.avg((F.col(forecast_col) - F.col("log_volume")) ** 2))


def _fit_least_squares(
    examples: DataFrame, features: list[Column], target: Column
) -> list[float]:
    """Build the normal equations in one aggregation and solve them. Uninformative features get a weight of zero."""
    product_sums = examples.select(
        *(F.sum(left * right) for left in features for right in [*features, target])
    ).first()
    augmented_matrix = np.array([total or 0.0 for total in product_sums]).reshape(
        len(features), -1
    )
    return np.linalg.lstsq(
        augmented_matrix[:, :-1], augmented_matrix[:, -1], rcond=1e-10
    )[0].tolist()
