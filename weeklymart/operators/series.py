"""Build clean weekly series per company from a fact table that contains duplicates and partial-week bars.

Each series is reduced to one row per company and calendar week by partial aggregation. A company then has at most
53 rows a year regardless of its fact count, which bounds the size of per-company windows and arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from weeklymart.functions.dates import week_start
from weeklymart.functions.numbers import is_valid_price
from weeklymart.operators.latest import max_row_per_key
from weeklymart.operators.star import with_date
from weeklymart.schemas import MEASURES

COMPANY_WEEK = ["company_id", "week_start"]


def company_week_window() -> WindowSpec:
    """Return a window partitioned by company and ordered by week."""
    return Window.partitionBy("company_id").orderBy("week_start")


def calendar_week_window(start_weeks_ago: int, end_weeks_ago: int = 0) -> WindowSpec:
    """Return a per-company range window between two calendar week offsets. Missing weeks count toward the range."""
    return (
        Window.partitionBy("company_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7 * start_weeks_ago, -7 * end_weeks_ago)
    )


def lag_in_series(column: Column | str, offset: int = 1) -> Column:
    """Return the value `offset` rows earlier in the company's series, regardless of calendar gaps."""
    return F.lag(column, offset).over(company_week_window())


def has_consecutive_prior_weeks(weeks: int = 1) -> Column:
    """Check whether the company's series contains all of the preceding `weeks` calendar weeks."""
    return F.datediff("week_start", lag_in_series("week_start", weeks)) == 7 * weeks


def week_over_week_return() -> Column:
    """Compute the simple return from the previous calendar week's close, or null if that week is missing."""
    return F.when(
        has_consecutive_prior_weeks(),
        F.col("close_price") / lag_in_series("close_price") - 1,
    )


def dated_facts(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Return facts with a non-null date, adding `week_date` and the Monday of that week, `week_start`."""
    weeks = dates.filter(F.isnotnull("week_date")).withColumn(
        "week_start", week_start("week_date")
    )
    return with_date(facts, weeks, ["week_date", "week_start"])


def priced_facts(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Return the dated facts with a positive, finite close."""
    return dated_facts(facts.filter(is_valid_price("close_price")), dates)


def latest_weekly_bars(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Return the latest-dated fact per company and week, breaking ties by highest measures."""
    return max_row_per_key(
        dated_facts(facts, dates), COMPANY_WEEK, ["week_date", *MEASURES]
    )


def weekly_closes(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Return the latest-dated valid `close_price` per company and week, breaking ties by highest price."""
    return max_row_per_key(
        priced_facts(facts, dates), COMPANY_WEEK, ["week_date", "close_price"]
    ).drop("week_date")


def weekly_volumes(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Return the maximum positive `stock_volume` per company and week."""
    facts_with_volume = dated_facts(facts.filter(F.col("stock_volume") > 0), dates)
    return facts_with_volume.groupBy(*COMPANY_WEEK).agg(
        F.max("stock_volume").alias("stock_volume")
    )


def weekly_returns(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Compute `weekly_return` per company and week, omitting weeks with no close in the previous calendar week."""
    returns = weekly_closes(facts, dates).select(
        *COMPANY_WEEK, week_over_week_return().alias("weekly_return")
    )
    return returns.filter(F.isnotnull("weekly_return"))


def collect_series_arrays(series: DataFrame, value_col: str) -> DataFrame:
    """Collect each company's series into one row with parallel `weeks` and `values` arrays, sorted by week."""
    points = F.sort_array(F.collect_list(F.struct("week_start", value_col)))
    aggregated = series.groupBy("company_id").agg(points.alias("points"))
    return aggregated.select(
        "company_id", "points.week_start", f"points.{value_col}"
    ).toDF("company_id", "weeks", "values")
