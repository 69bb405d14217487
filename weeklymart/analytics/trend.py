"""Trend signals from simple and exponential moving averages of the weekly closes."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weeklymart.functions.conditions import first_matching_label
from weeklymart.operators.series import (
    COMPANY_WEEK,
    collect_series_arrays,
    company_week_window,
    lag_in_series,
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Prevents false crossovers when the averages differ only by floating-point noise, e.g. for a flat price.
CROSSOVER_MARGIN = 1.000000001


def detect_crossovers(closes: DataFrame, short: int = 10, long: int = 40) -> DataFrame:
    """Compute moving averages of each company's last `short` and `long` closes, and flag crossover weeks."""
    averages = [
        _simple_moving_average(periods).alias(f"average_{periods}")
        for periods in (short, long)
    ]
    is_above = F.col("is_above")
    was_above = F.col("was_above")
    return (
        closes.select(*COMPANY_WEEK, *averages)
        .withColumn(
            "is_above",
            F.col(f"average_{short}") > F.col(f"average_{long}") * CROSSOVER_MARGIN,
        )
        .withColumn("was_above", lag_in_series(is_above))
        .withColumn(
            "crossing",
            first_matching_label(
                {"up": is_above & ~was_above, "down": was_above & ~is_above}
            ),
        )
        .drop("is_above", "was_above")
    )


def compute_macd(
    closes: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs, `macd` and `signal_line` over each company's full history.

    Window functions cannot express the recursion, so a vectorized Arrow UDF runs it on each company's array of closes.
    """

    @F.arrow_udf("array<struct<fast: double, slow: double, signal: double>>")
    def macd_udf(series: pa.Array) -> pa.Array:
        return _compute_macd_series(series, fast, slow, signal)

    emas = collect_series_arrays(closes, "close_price").select(
        "company_id", "weeks", macd_udf("values").alias("ema")
    )
    return emas.select(
        "company_id", F.inline(F.arrays_zip("weeks", "ema")).alias("week_start", "ema")
    ).select(
        *COMPANY_WEEK,
        F.col("ema.fast").alias(f"ema_{fast}"),
        F.col("ema.slow").alias(f"ema_{slow}"),
        (F.col("ema.fast") - F.col("ema.slow")).alias("macd"),
        F.col("ema.signal").alias("signal_line"),
    )


def _simple_moving_average(periods: int) -> Column:
    window = company_week_window()
    return F.when(
        F.row_number().over(window) >= periods,
        F.avg("close_price").over(window.rowsBetween(1 - periods, 0)),
    )


def _compute_macd_series(
    series: pa.ListArray, fast_span: int, slow_span: int, signal_span: int
) -> pa.ListArray:
    lengths = series.value_lengths().to_numpy()
    ends = lengths.cumsum()
    starts = ends - lengths

    def compute_ema(values: np.ndarray, span: int) -> np.ndarray:
        ema = values.copy()
        for step in range(1, lengths.max(initial=0)):
            idx = starts[lengths > step] + step
            ema[idx] = ema[idx - 1] + 2 / (span + 1) * (values[idx] - ema[idx - 1])
        return ema

    closes = series.flatten().to_numpy()
    fast = compute_ema(closes, fast_span)
    slow = compute_ema(closes, slow_span)
    emas = pa.StructArray.from_arrays(
        [fast, slow, compute_ema(fast - slow, signal_span)], ["fast", "slow", "signal"]
    )
    return pa.ListArray.from_arrays([0, *ends], emas)
