"""Trading activity: volume spikes, and turnover by year, sector and industry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weeklymart.functions.numbers import is_valid_price, middle_pair
from weeklymart.operators.frames import evaluate_once
from weeklymart.operators.series import COMPANY_WEEK, calendar_week_window
from weeklymart.operators.star import with_date
from weeklymart.schemas import FACT_KEY


def detect_spikes(
    volumes: DataFrame, factor: int = 3, weeks: int = 26, min_weeks: int = 13
) -> DataFrame:
    """Return weeks whose volume exceeds `factor` times the company's exact median over the preceding calendar weeks."""
    volume = F.col("stock_volume")
    trailing = volumes.withColumn(
        "earlier", F.collect_list(volume).over(calendar_week_window(weeks, 1))
    )
    # Decimals keep the comparison exact for volumes that would lose precision as doubles.
    lower, upper = middle_pair("ordered")
    twice_median = lower.cast("decimal(20)") + upper
    median = twice_median.cast("double") / 2
    return (
        evaluate_once(
            trailing.filter(F.size("earlier") >= min_weeks),
            "ordered",
            F.sort_array("earlier"),
        )
        .filter(volume.cast("decimal(20)") * 2 > twice_median * factor)
        .select(
            *COMPANY_WEEK,
            volume,
            median.alias("median_volume"),
            (volume / median).alias("volume_ratio"),
        )
    )


def turnover_rollup(
    facts: DataFrame, companies: DataFrame, dates: DataFrame
) -> DataFrame:
    """Roll up turnover and bar and company counts by year, sector and industry (`rollup_level` 0; 3 is the total)."""
    valid_facts = facts.filter(
        is_valid_price("close_price") & (F.col("stock_volume") >= 0)
    )
    # Pre-aggregate so that the four rollup levels expand company-year rows instead of individual bars.
    yearly_totals = (
        with_date(valid_facts, dates, ["cal_year"])
        .groupBy(*FACT_KEY, "cal_year")
        .agg(F.max(F.col("close_price") * F.col("stock_volume")).alias("turnover"))
        .groupBy("company_id", "cal_year")
        .agg(F.count("*").alias("bars"), F.sum("turnover").alias("turnover"))
    )
    return (
        yearly_totals.join(
            companies.select("company_id", "sector", "industry"), "company_id"
        )
        .rollup("cal_year", "sector", "industry")
        .agg(
            F.bit_count(F.grouping_id()).alias("rollup_level"),
            F.sum("bars").alias("bars"),
            F.count_distinct("company_id").alias("companies"),
            F.sum("turnover").alias("turnover"),
        )
        .select(
            "rollup_level",
            "cal_year",
            "sector",
            "industry",
            "bars",
            "companies",
            "turnover",
        )
    )
