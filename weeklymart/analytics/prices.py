"""Per-company price analytics: monthly bars, returns, trailing highs and lows, and weekly top movers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weeklymart.functions.dates import month_start
from weeklymart.operators.series import COMPANY_WEEK, calendar_week_window


def roll_up_months(weekly_bars_df: DataFrame) -> DataFrame:
    """Aggregate weekly bars by company and month, ignoring null measures.

    Each week is assigned entirely to the month of its `week_date`.
    """
    return weekly_bars_df.groupBy(
        "company_id", month_start("week_date").alias("month_start")
    ).agg(
        F.min_by("open_price", _date_if_not_null("open_price")).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", _date_if_not_null("close_price")).alias("close_price"),
        F.try_sum("stock_volume").alias("stock_volume"),
        F.count("*").alias("week_count"),
    )


def period_returns(closes_df: DataFrame) -> DataFrame:
    """Add 1-week and 52-week returns to each close. A return is null if the earlier week has no close."""
    return closes_df.withColumns(
        {
            "weekly_return": _trailing_return(weeks=1),
            "yearly_return": _trailing_return(weeks=52),
        }
    )


def trailing_extremes(closes_df: DataFrame, weeks: int = 52) -> DataFrame:
    """Compute the rolling high and low close over `weeks` calendar weeks, and flag new highs and lows.

    The range includes the current week.
    """
    close = F.col("close_price")
    prior_window = calendar_week_window(weeks - 1, 1)
    return closes_df.withColumns(
        {
            "high": F.max(close).over(prior_window),
            "low": F.min(close).over(prior_window),
        }
    ).select(
        *COMPANY_WEEK,
        close,
        F.greatest(close, "high").alias(f"high_{weeks}"),
        F.least(close, "low").alias(f"low_{weeks}"),
        (close > F.coalesce("high", close)).alias("new_high"),
        (close < F.coalesce("low", close)).alias("new_low"),
    )


def rank_top_movers(
    returns_df: DataFrame, companies_df: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each week's `top_n` gains and losses. Spark applies the rank limit within each task before the shuffle."""
    weekly_return = F.col("weekly_return")
    rank_window = Window.partitionBy("week_start", "direction").orderBy(
        F.abs(weekly_return).desc(), "company_id"
    )
    return (
        returns_df.filter(weekly_return != 0)
        .withColumn("direction", F.when(weekly_return > 0, "gain").otherwise("loss"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(companies_df, "company_id", "left")
        .select(
            "week_start", "direction", "place", "company_id", "symbol", "weekly_return"
        )
    )


def _date_if_not_null(measure: str) -> Column:
    return F.when(F.isnotnull(measure), F.col("week_date"))


def _trailing_return(weeks: int) -> Column:
    return (
        F.col("close_price")
        / F.max("close_price").over(calendar_week_window(weeks, weeks))
        - 1
    )
