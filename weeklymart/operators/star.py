"""Insert-only merge logic and dimension lookups for the star schema.

Keys match exactly and nulls never match. Stored rows are never updated, and duplicates in a batch are all inserted.
An initial build is the same merge into empty tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weeklymart.functions.dates import calendar_fields
from weeklymart.operators.frames import with_shuffle_hint
from weeklymart.operators.joins import (
    join_lookup,
    prefilter_by_batch_keys,
    sample_for_skew,
    anti_join,
)
from weeklymart.operators.keys import assign_keys
from weeklymart.schemas import FACT_KEY, PROFILE_COLUMNS

# Spark estimates about five bytes per fact key (an id pair), but each takes over fifty in a broadcast.
FACT_KEY_COMPRESSION_RATIO = 10


def new_date_rows(prices: DataFrame, stored: DataFrame) -> DataFrame:
    """Build a date dimension row with a surrogate key for each distinct staged `week_date` not in `stored`."""
    new_dates = prices.select("week_date").distinct().join(stored, "week_date", "anti")
    return assign_keys(new_dates, "date_id", ["week_date"], stored).withColumns(
        calendar_fields("week_date")
    )


def new_company_rows(profiles: DataFrame, stored: DataFrame) -> DataFrame:
    """Build a company row, with a surrogate key and earliest run, for each distinct staged profile of a new symbol."""
    stored_symbols = prefilter_by_batch_keys(
        stored.select("symbol"), profiles, "symbol"
    )
    new_profiles = (
        anti_join(profiles, stored_symbols, ["symbol"])
        .groupBy(*PROFILE_COLUMNS)
        .agg(F.min("run_no").alias("run_no"))
    )
    return assign_keys(new_profiles, "company_id", PROFILE_COLUMNS, stored)


def join_prices_to_dimensions(
    prices: DataFrame, companies: DataFrame, dates: DataFrame
) -> DataFrame:
    """Add dimension ids to prices by symbol and date, returning one row per matching pair of dimension rows."""
    return join_lookup(
        _with_date_ids(prices, dates),
        companies.select("symbol", "company_id"),
        ["symbol"],
    )


def join_weeks_to_dimensions(
    weeks: DataFrame, companies: DataFrame, dates: DataFrame
) -> DataFrame:
    """Like `join_prices_to_dimensions`, for few rows per symbol and date, where any symbol skew is in `companies`."""
    return join_lookup(
        companies.select("symbol", "company_id"),
        _with_date_ids(weeks, dates),
        ["symbol"],
    )


def new_fact_rows(
    prices: DataFrame, companies: DataFrame, dates: DataFrame, stored: DataFrame
) -> DataFrame:
    """Build the fact rows whose key is not in `stored`. Only facts for companies in the batch are compared."""
    companies = prefilter_by_batch_keys(
        companies.select("symbol", "company_id"), prices, "symbol"
    )
    batch_companies = companies.join(
        with_shuffle_hint(prices.select("symbol").distinct()), "symbol", "semi"
    )
    stored = prefilter_by_batch_keys(
        stored.select(*FACT_KEY),
        batch_companies,
        "company_id",
        FACT_KEY_COMPRESSION_RATIO,
    )
    skew_sample = (
        sample_for_skew(prices)
        .join(dates, "week_date")
        .join(with_shuffle_hint(companies), "symbol")
    )
    return anti_join(
        join_prices_to_dimensions(prices, companies, dates),
        stored,
        FACT_KEY,
        skew_sample,
        FACT_KEY_COMPRESSION_RATIO,
    )


def with_company(
    facts: DataFrame, companies: DataFrame, columns: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join the given company dimension columns onto the facts."""
    return join_lookup(
        facts, companies.select("company_id", *columns), ["company_id"], how
    )


def with_date(
    facts: DataFrame, dates: DataFrame, columns: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join the given date dimension columns onto the facts."""
    return join_lookup(facts, dates.select("date_id", *columns), ["date_id"], how)


def _with_date_ids(prices: DataFrame, dates: DataFrame) -> DataFrame:
    return join_lookup(prices, dates.select("week_date", "date_id"), ["week_date"])
