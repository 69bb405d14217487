"""A GARCH(1,1) model with variance targeting for each company (Bollerslev, 1986)."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weeklymart.operators.series import collect_series_arrays
from weeklymart.session import get_task_count

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_PERSISTENCE = 0.999
GRID_STEP = 0.05
REFINEMENT_ITERATIONS = 8
COMPANIES_PER_BLOCK = 256
_FIT_FIELDS = ("base_variance", "alpha", "beta", "loss", "next_volatility")


def fit_garch(returns: DataFrame, min_returns: int = 52) -> DataFrame:
    """Return the fitted `alpha`, `beta`, `loss` and `next_volatility` per company with enough returns, not all zero.

    The loss can have several local minima, so a full grid search runs before the best point is refined.
    """

    @F.arrow_udf(f"struct<{', '.join(f'{field}: double' for field in _FIT_FIELDS)}>")
    def fit(series: pa.Array) -> pa.Array:
        blocks = (
            series.slice(start, COMPANIES_PER_BLOCK)
            for start in range(0, len(series), COMPANIES_PER_BLOCK)
        )
        return pa.StructArray.from_arrays(
            list(np.hstack([_fit_block(block) for block in blocks])), _FIT_FIELDS
        )

    series = collect_series_arrays(returns, "weekly_return").drop("weeks")
    eligible = series.filter(
        (F.size("values") >= min_returns) & F.exists("values", lambda value: value != 0)
    )
    # Fitting is CPU-heavy relative to its input size, so set the partition count explicitly.
    fitted = eligible.repartition(
        get_task_count(returns.sparkSession), "company_id"
    ).withColumn("fit", fit("values"))
    return fitted.select(
        "company_id", F.size("values").cast("bigint").alias("observations"), "fit.*"
    )


def _fit_block(series: pa.ListArray) -> np.ndarray:
    """Run a vectorised fit on a block of companies. Axis 0 is companies; axis 1 is weeks or candidate parameters."""
    lengths = series.value_lengths().to_numpy()
    squared_returns = np.zeros((len(lengths), lengths.max()))
    squared_returns[np.arange(lengths.max()) < lengths[:, None]] = (
        series.flatten().to_numpy() ** 2
    )
    longest_first = np.argsort(-lengths)
    squared_returns, lengths = squared_returns[longest_first], lengths[longest_first]
    base_variance = squared_returns.sum(axis=1, keepdims=True) / lengths[:, None]

    def select_best(alpha: np.ndarray, beta: np.ndarray) -> list[np.ndarray]:
        alpha, beta, _ = np.broadcast_arrays(alpha, beta, base_variance)
        loss, variance = _evaluate_candidates(
            squared_returns, lengths, base_variance, alpha, beta
        )
        best_index = np.argmin(np.where(np.isnan(loss), np.inf, loss), axis=1)[:, None]
        return [
            np.take_along_axis(values, best_index, axis=1)
            for values in (alpha, beta, loss, variance)
        ]

    num_steps = round(1 / GRID_STEP)
    grid = (
        np.array([(a, b) for a in range(num_steps) for b in range(num_steps - a)])
        * GRID_STEP
    )
    alpha, beta, loss, variance = select_best(*grid.T)
    offsets = np.array([(a, b) for a in (0, -1, 1) for b in (0, -1, 1)]).T
    for iteration in range(1, REFINEMENT_ITERATIONS + 1):
        step = GRID_STEP / 2**iteration
        trial_alpha = np.maximum(alpha + step * offsets[0], 0)
        trial_beta = np.maximum(beta + step * offsets[1], 0)
        valid = trial_alpha + trial_beta <= MAX_PERSISTENCE
        alpha, beta, loss, variance = select_best(
            np.where(valid, trial_alpha, alpha), np.where(valid, trial_beta, beta)
        )
    return np.hstack([base_variance, alpha, beta, loss, np.sqrt(variance)])[
        np.argsort(longest_first)
    ].T


def _evaluate_candidates(
    squared_returns: np.ndarray,
    lengths: np.ndarray,
    base_variance: np.ndarray,
    alpha: np.ndarray,
    beta: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the Gaussian loss and one-step-ahead variance for each company and candidate.

    Series must be sorted by descending length, so that those still active in a given week are the leading rows.
    """
    omega = base_variance * (1 - alpha - beta)
    variance = np.broadcast_to(base_variance, omega.shape).copy()
    loss = np.zeros(omega.shape)
    for week in range(lengths[0]):
        active = slice(np.count_nonzero(lengths > week))
        squared_return = squared_returns[active, week, None]
        current_variance = variance[active]
        loss[active] += np.log(current_variance) + squared_return / current_variance
        variance[active] = (
            omega[active]
            + alpha[active] * squared_return
            + beta[active] * current_variance
        )
    return loss, variance
