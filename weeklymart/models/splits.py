"""Infer share splits from unadjusted bars and back-adjust the price history.

A split appears as a persistent price jump that is much larger than the company's typical move and close to a common
split ratio. This distinguishes it from a data entry error, which reverts the next week, and from a crash, which matches
no ratio. A split on the first day of a week falls between the previous close and the open. On any other day it falls
inside the bar: the open is pre-split, the close is post-split, and that week's own move adds noise to the ratio.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weeklymart.functions.numbers import array_median, is_valid_price
from weeklymart.operators.series import COMPANY_WEEK, company_week_window, lag_in_series
from weeklymart.schemas import MEASURES

# Common split ratios, in new shares per old share. Reverse splits use their reciprocals.
WHOLE_RATIOS = (2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 25, 30, 40, 50, 100)
# These ratios are indistinguishable from a large weekly loss unless the jump falls between two bars.
FRACTIONAL_RATIOS = (1.5, 2.5)

# Minimum jump and maximum deviation from the split ratio, in multiples of the company's median weekly move.
LEAST_JUMP, GREATEST_MISS = 7, 4
# Deviations in log space: one that is always tolerated, and one small enough to need no volume confirmation.
NEAR_MISS, EXACT_MISS = 0.10, 0.03
# Maximum difference between the jump and the shift in median log price across the surrounding weeks.
LEVEL_TOLERANCE = 0.25
LEVEL_WEEKS, VOLUME_WEEKS = 3, 8
# Jumps across longer gaps in the series are ignored, since the price could have moved by any amount.
MAX_GAP_DAYS = 28


def find_splits(bars: DataFrame) -> DataFrame:
    """Add `split_ratio` (new shares per old share), set on the first bar to close after each split and null elsewhere.

    `split_in_week` indicates whether that bar opened before the split.
    """
    jump = F.col("jump")
    deviation = F.col("nearest.miss")
    typical_move = F.col("typical_move")
    persists = (
        F.abs(array_median("levels_before") - array_median("levels_after") - jump)
        < LEVEL_TOLERANCE
    )
    volume_confirms = (
        F.try_divide(
            array_median("volumes_after") - array_median("volumes_before"), jump
        )
        > 0.5
    )
    has_enough_prices = F.least(F.size("levels_before"), F.size("levels_after")) > 1
    price_confirms = (
        (deviation < EXACT_MISS) & (F.col("nearest.ratio") >= 2) & has_enough_prices
    )
    near_ratio = deviation < F.greatest(GREATEST_MISS * typical_move, F.lit(NEAR_MISS))
    ratio = F.when(
        near_ratio & persists & (price_confirms | volume_confirms),
        F.pow("nearest.ratio", F.signum(jump)),
    )

    is_candidate = (F.abs(jump) > LEAST_JUMP * typical_move) & (
        F.col("step_days") <= MAX_GAP_DAYS
    )
    return (
        _with_window_features(bars)
        .withColumn(
            "nearest",
            F.when(is_candidate, _nearest_ratio(F.abs(jump), F.col("in_week"))),
        )
        .withColumn("split_ratio", ratio)
        .withColumn(
            "split_in_week", F.when(F.isnotnull("split_ratio"), F.col("in_week"))
        )
        .select(*bars.columns, "split_ratio", "split_in_week")
    )


def back_adjust(bars_with_splits: DataFrame) -> DataFrame:
    """Return each bar's raw and split-adjusted values. `adjustment_factor` is the product of all later split ratios.

    For an intra-week split, the open, either the high or the low, and about half of the trading are pre-split.
    """
    later_weeks = (
        Window.partitionBy("company_id")
        .orderBy(F.desc("week_start"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bar_ratio = F.when(F.col("split_in_week"), F.col("split_ratio")).otherwise(1)
    factor = F.col("adjustment_factor")
    open_ = F.col("open_price") / bar_ratio
    close = F.col("close_price")
    high = F.col("high_price") / F.greatest(bar_ratio, F.lit(1))
    low = F.col("low_price") / F.least(bar_ratio, F.lit(1))
    prices = {
        "adjusted_open": open_,
        "adjusted_high": F.when(bar_ratio == 1, high).otherwise(
            F.greatest(open_, high, low, close)
        ),
        "adjusted_low": F.when(bar_ratio == 1, low).otherwise(
            F.least(open_, high, low, close)
        ),
        "adjusted_close": close,
    }
    volume = F.col("stock_volume") * (2 * bar_ratio / (1 + bar_ratio))
    return (
        bars_with_splits.select(
            *COMPANY_WEEK, "week_date", *MEASURES, "split_ratio", "split_in_week"
        )
        .withColumn(
            "adjustment_factor",
            F.coalesce(F.product("split_ratio").over(later_weeks), F.lit(1.0)),
        )
        .withColumns({name: price / factor for name, price in prices.items()})
        .withColumn("adjusted_volume", F.rint(volume * factor).try_cast("bigint"))
    )


def _with_window_features(bars: DataFrame) -> DataFrame:
    """Add each bar's `jump` and the log prices and log volumes of the surrounding weeks.

    `jump` is the drop in log price from previous close to open or, if `in_week`, from open to close, whichever is
    larger in magnitude.
    """
    window = company_week_window()
    log_price = F.col("level")
    prev_log_price = F.col("last_level")
    log_open = F.coalesce(_valid_log_price("open_price"), prev_log_price)
    in_week = F.abs(log_open - log_price) > F.abs(prev_log_price - log_open)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        bars.withColumn(
            "level",
            F.coalesce(_valid_log_price("close_price"), _valid_log_price("open_price")),
        )
        .withColumn("log_volume", F.ln("stock_volume"))
        .withColumn(
            "last_level",
            F.last(log_price, True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumns(
            {
                "in_week": in_week,
                "jump": F.when(in_week, log_open - log_price).otherwise(
                    prev_log_price - log_open
                ),
                "typical_move": F.percentile_approx(
                    F.abs(log_price - prev_log_price), 0.5
                ).over(full_window),
                "step_days": F.datediff("week_start", lag_in_series("week_start")),
                "levels_before": F.collect_list(log_price).over(
                    window.rowsBetween(-LEVEL_WEEKS, -1)
                ),
                "levels_after": F.collect_list(log_price).over(
                    window.rowsBetween(0, LEVEL_WEEKS - 1)
                ),
                "volumes_before": F.collect_list("log_volume").over(
                    window.rowsBetween(-VOLUME_WEEKS, -1)
                ),
                "volumes_after": F.collect_list("log_volume").over(
                    window.rowsBetween(0, VOLUME_WEEKS - 1)
                ),
            }
        )
    )


def _valid_log_price(price_col: str) -> Column:
    """Return the log price, or null if it is invalid or far enough outside the bar's range to be a data entry error."""
    price = F.col(price_col)
    high = F.col("high_price")
    low = F.col("low_price")
    is_outlier = ((price > 1.5 * high) & (price > 1.5 * low)) | (
        (1.5 * price < high) & (1.5 * price < low)
    )
    return F.when(is_outlier, None).when(is_valid_price(price_col), F.ln(price))


def _nearest_ratio(log_jump: Column, whole_only: Column) -> Column:
    """Return the common split `ratio` closest to an absolute log price jump, with its deviation as `miss`."""
    whole_ratios = [float(ratio) for ratio in WHOLE_RATIOS]
    ratios = F.when(whole_only, F.lit(whole_ratios)).otherwise(
        F.lit([*whole_ratios, *FRACTIONAL_RATIOS])
    )
    deviations = F.transform(
        ratios,
        lambda x: F.struct(F.abs(log_jump - F.ln(x)).alias("miss"), x.alias("ratio")),
    )
    return F.array_min(deviations)
