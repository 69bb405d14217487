"""Risk metrics: volatility, drawdown, beta, correlation and tail quantiles."""

from __future__ import annotations

from math import sqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weeklymart.functions.numbers import correlation, has_multiple_values
from weeklymart.operators.joins import join_lookup, semi_join, sample_for_skew
from weeklymart.operators.series import (
    COMPANY_WEEK,
    calendar_week_window,
    dated_facts,
    company_week_window,
    weekly_returns,
)
from weeklymart.sources.scratch import materialize

WEEKS_PER_YEAR = 52
QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def trailing_volatility(
    returns: DataFrame, weeks: int = 26, min_returns: int = 13
) -> DataFrame:
    """Compute the annualised standard deviation of each company's returns over a trailing calendar-week window."""
    window = calendar_week_window(weeks - 1)
    observations = F.count("*").over(window)
    volatility = F.when(
        observations >= min_returns,
        F.stddev_samp("weekly_return").over(window) * sqrt(WEEKS_PER_YEAR),
    )
    return returns.select(
        *COMPANY_WEEK,
        observations.alias("observations"),
        volatility.alias("volatility"),
    )


def max_drawdowns(closes: DataFrame) -> DataFrame:
    """Return each company's maximum drawdown with its peak, trough and recovery weeks."""
    close = F.col("close_price")
    week = F.col("week_start")
    trough = F.col("worst")
    drawdown = F.struct((close / F.col("peak") - 1).alias("change"), week, "peak")
    events = {
        "peak_week": close == trough.peak,
        "trough_week": week == trough.week_start,
        "recovery_week": (week > trough.week_start) & (close >= trough.peak),
    }
    return (
        closes.withColumn("peak", F.max(close).over(company_week_window()))
        .withColumn("worst", F.min(drawdown).over(Window.partitionBy("company_id")))
        .groupBy("company_id")
        .agg(
            F.abs(F.min(trough.change)).alias("max_drawdown"),
            *(
                F.min(F.when((trough.change < 0) & condition, week)).alias(name)
                for name, condition in events.items()
            ),
        )
    )


def compute_betas(returns: DataFrame, min_returns: int = 26) -> DataFrame:
    """Compute each company's OLS beta, alpha and correlation against the equal-weighted market return."""
    # Safe to broadcast: one row per calendar week, regardless of the number of companies.
    market = F.broadcast(
        returns.groupBy("week_start").agg(F.avg("weekly_return").alias("market_return"))
    )
    return_cols = ("weekly_return", "market_return")
    market_varies = has_multiple_values("market_return")
    return (
        returns.join(market, "week_start")
        .groupBy("company_id")
        .agg(
            F.count("*").alias("observations"),
            F.when(market_varies, F.regr_slope(*return_cols)).alias("beta"),
            F.when(market_varies, F.regr_intercept(*return_cols)).alias("alpha"),
            correlation(*return_cols).alias("correlation"),
        )
        .filter(F.col("observations") >= min_returns)
    )


def leader_correlations(
    facts: DataFrame,
    companies: DataFrame,
    dates: DataFrame,
    top_n: int = 5,
    min_returns: int = 26,
) -> DataFrame:
    """Correlate each company's returns with those of its industry's `top_n` largest companies, over overlapping weeks.

    Leader returns are computed first, from the leaders' facts only, so each return joins to at most `top_n` rows.
    """
    rank_window = Window.partitionBy("industry").orderBy(
        F.desc("market_cap"), "company_id"
    )
    members = companies.filter(F.isnotnull("industry")).select(
        "company_id", "industry", "market_cap"
    )
    ranked = members.filter(F.col("market_cap") > 0).withColumn(
        "place", F.row_number().over(rank_window)
    )
    leaders = materialize(
        ranked.filter(F.col("place") <= top_n).select("company_id", "industry"),
        "leaders",
    )
    leader_returns = materialize(
        weekly_returns(semi_join(facts, leaders, ["company_id"]), dates)
        .join(leaders, "company_id")
        .withColumnsRenamed(
            {"company_id": "leader_id", "weekly_return": "leader_return"}
        ),
        "leader-returns",
    )

    member_returns = weekly_returns(facts, dates).join(members, "company_id")
    sample = dated_facts(sample_for_skew(facts), dates).join(members, "company_id")
    return (
        join_lookup(
            member_returns, leader_returns, ["industry", "week_start"], sample=sample
        )
        .filter(F.col("company_id") != F.col("leader_id"))
        .groupBy("company_id", "leader_id", "industry")
        .agg(
            F.count("*").alias("observations"),
            correlation("weekly_return", "leader_return").alias("correlation"),
        )
        .filter(F.col("observations") >= min_returns)
    )


def return_quantiles(returns: DataFrame, companies: DataFrame) -> DataFrame:
    """Estimate weekly return quantiles per sector and year, using a mergeable sketch of bounded size."""
    quantiles = F.percentile_approx(
        "weekly_return", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        returns.join(companies.select("company_id", "sector"), "company_id", "left")
        .groupBy("sector", F.year("week_start").cast("bigint").alias("cal_year"))
        .agg(
            F.count("*").alias("observations"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )
