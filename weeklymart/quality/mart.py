"""Data quality checks for the stored mart: integrity, coverage and reconciliation with the daily feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weeklymart.functions.conditions import any_null, first_matching_label
from weeklymart.operators.bars import quotes_to_bar, collect_weekly_quotes
from weeklymart.operators.frames import union_all
from weeklymart.operators.joins import join_lookup
from weeklymart.operators.series import COMPANY_WEEK, dated_facts, lag_in_series
from weeklymart.operators.star import with_date
from weeklymart.schemas import FACT_KEY


def compute_integrity_counts(
    facts: DataFrame, companies: DataFrame, dates: DataFrame
) -> DataFrame:
    """Return eleven named counts: rows per table, null and duplicate keys, orphan facts and companies without facts."""
    facts_with_dates = with_date(
        facts, dates.withColumn("has_date", F.lit(True)), ["has_date"], "left"
    )
    fact_counts_by_company = (
        facts_with_dates.groupBy(*FACT_KEY)
        .agg(
            F.count("*").alias("facts"),
            F.count_if(F.isnull("has_date")).alias("undated"),
        )
        .groupBy("company_id")
        .agg(
            F.sum("facts").alias("facts"),
            F.count_if(F.col("facts") > 1).alias("repeated"),
            F.sum("undated").alias("undated"),
        )
    )
    fact_checks = _aggregate_checks(
        fact_counts_by_company.join(
            companies.select("company_id", F.lit(True).alias("has_company")),
            "company_id",
            "full",
        ),
        fact_rows=F.sum("facts"),
        repeated_fact_keys=F.sum("repeated"),
        facts_without_company=F.sum(F.when(F.isnull("has_company"), F.col("facts"))),
        facts_without_date=F.sum("undated"),
        companies_without_facts=F.count_if(F.isnull("facts")),
    )
    date_checks = _compute_key_checks(
        dates, "week_date", "date_rows", "null_dates", "repeated_dates"
    )
    company_checks = _compute_key_checks(
        companies, "symbol", "company_rows", "null_symbols", "repeated_symbols"
    )
    return union_all([date_checks, company_checks, fact_checks])


def compute_year_coverage(facts: DataFrame, dates: DataFrame, year: int) -> DataFrame:
    """Return the date dimension rows for `year`, each with its fact count and distinct company count."""
    year_dates = dates.filter(F.col("cal_year") == year)
    counts = (
        with_date(facts, year_dates, [])
        .groupBy("date_id")
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_distinct("company_id").alias("companies"),
        )
    )
    return year_dates.join(counts, "date_id", "left").fillna(
        0, ["fact_rows", "companies"]
    )


def compute_freshness(
    universe: DataFrame,
    facts: DataFrame,
    companies: DataFrame,
    dates: DataFrame,
    stale_days: int = 7,
) -> DataFrame:
    """Return each watchlist symbol's latest stored week and how many days it lags the mart's latest week."""
    last_weeks = (
        dated_facts(facts, dates)
        .groupBy("company_id")
        .agg(F.max("week_date").alias("last_week"))
    )
    stored_symbols = (
        companies.join(last_weeks, "company_id", "left")
        .groupBy("symbol")
        .agg(F.max("last_week").alias("last_week"), F.lit(True).alias("has_company"))
    )
    watchlist_symbols = universe.groupBy("symbol").agg(
        F.count_distinct("list_id").alias("lists")
    )
    latest_mart_week = last_weeks.select(F.max("last_week")).scalar()
    status_rules = {
        "no_company": F.isnull("has_company"),
        "no_prices": F.isnull("last_week"),
        "stale": F.col("days_behind") >= stale_days,
    }
    return (
        watchlist_symbols.join(stored_symbols, "symbol", "left")
        .withColumn(
            "days_behind",
            F.datediff(F.to_date(latest_mart_week), F.to_date("last_week")).cast(
                "bigint"
            ),
        )
        .select(
            "symbol",
            "lists",
            "last_week",
            "days_behind",
            first_matching_label(status_rules, "current").alias("status"),
        )
    )


def find_missing_weeks(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Find gaps within each company's weekly series, identified by the Mondays of the first and last missing weeks."""
    covered_weeks = dated_facts(facts, dates).select(*COMPANY_WEEK).distinct()
    gaps = covered_weeks.withColumn("week_before", lag_in_series("week_start")).select(
        "company_id",
        F.date_add("week_before", 7).alias("gap_start"),
        F.date_sub("week_start", 7).alias("gap_end"),
        (F.datediff("week_start", "week_before") / 7 - 1)
        .cast("bigint")
        .alias("weeks_missing"),
    )
    return gaps.filter(F.col("weeks_missing") > 0)


def reconcile(
    quotes: DataFrame, facts: DataFrame, companies: DataFrame, dates: DataFrame
) -> DataFrame:
    """Compare each fact's close and volume with daily quotes aggregated from its week's Monday through its date."""
    weekly_quotes = join_lookup(
        companies.select("symbol", "company_id"),
        collect_weekly_quotes(quotes),
        ["symbol"],
    )
    bar_from_quotes = quotes_to_bar(F.col("days"))
    is_match = (F.col("close_price") == F.col("daily_close")) & (
        F.col("stock_volume") == F.col("daily_volume")
    )
    status_rules = {
        "incomplete": any_null(
            "close_price", "daily_close", "stock_volume", "daily_volume"
        ),
        "match": is_match,
    }
    return (
        join_lookup(dated_facts(facts, dates), weekly_quotes, COMPANY_WEEK)
        .withColumn(
            "days",
            F.filter("days", lambda quote: quote.trade_date <= F.to_date("week_date")),
        )
        .filter(F.size("days") > 0)
        .select(
            *("company_id", "symbol", "week_date", "close_price", "stock_volume"),
            bar_from_quotes["quote_days"].alias("quote_days"),
            bar_from_quotes["close_price"].alias("daily_close"),
            bar_from_quotes["stock_volume"].alias("daily_volume"),
        )
        .withColumn("status", first_matching_label(status_rules, otherwise="mismatch"))
    )


def _compute_key_checks(
    dimension: DataFrame,
    key: str,
    row_check_name: str,
    null_check_name: str,
    duplicate_check_name: str,
) -> DataFrame:
    row_count = F.col("count")
    checks = {
        row_check_name: F.sum(row_count),
        null_check_name: F.sum(F.when(F.isnull(key), row_count)),
        duplicate_check_name: F.count_if(F.isnotnull(key) & (row_count > 1)),
    }
    return _aggregate_checks(dimension.groupBy(key).count(), **checks)


def _aggregate_checks(df: DataFrame, **checks: Column) -> DataFrame:
    totals = df.agg(
        *(F.coalesce(expr, F.lit(0)).alias(name) for name, expr in checks.items())
    )
    return totals.unpivot([], list(checks), "check_name", "check_count")
