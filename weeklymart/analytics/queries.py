"""Analytics queries. Each takes a SparkSession and the data directory that contains the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weeklymart.analytics import (
    factor,
    issuers,
    portfolios,
    prices,
    risk,
    sectors,
    trend,
    volume,
)
from weeklymart.operators import series
from weeklymart.operators.frames import union_all
from weeklymart.schemas import (
    COMPANY_INFO,
    DIM_COMPANY,
    DIM_DATE,
    FACT,
    MART_TABLES,
    SYMBOL_UNIVERSE,
)
from weeklymart.sources.tables import read_table, read_tables


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the weekly fact table into monthly bars per company."""
    return prices.roll_up_months(
        series.latest_weekly_bars(*read_tables(spark, data_dir, FACT, DIM_DATE))
    )


def weekly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's weekly close with its one-week and one-year returns."""
    return prices.period_returns(_read_closes(spark, data_dir))


def high_low_52_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's trailing 52-week closing high and low, and flag new highs and lows."""
    return prices.trailing_extremes(_read_closes(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's ten biggest gainers and losers."""
    return prices.rank_top_movers(*_read_returns_and_companies(spark, data_dir))


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's 10-week and 40-week moving averages and flag crossovers."""
    return trend.detect_crossovers(_read_closes(spark, data_dir))


def exponential_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's 12-week and 26-week exponential moving averages, MACD and signal line."""
    return trend.compute_macd(_read_closes(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's annualised volatility over the trailing 26 weeks."""
    return risk.trailing_volatility(_read_returns(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's maximum drawdown with its peak, trough and recovery weeks."""
    return risk.max_drawdowns(_read_closes(spark, data_dir))


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's beta against the equal-weighted market."""
    return risk.compute_betas(_read_returns(spark, data_dir))


def industry_leader_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's return correlation with the five largest companies in its industry."""
    return risk.leader_correlations(*read_tables(spark, data_dir, *MART_TABLES))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tail quantiles and the median of weekly returns per sector and year, for historical value at risk."""
    return risk.return_quantiles(*_read_returns_and_companies(spark, data_dir))


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the leading factor of all companies' weekly returns and its explained variance ratio."""
    return factor.compute_leading_factor(_read_returns(spark, data_dir))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weeks in which a company's volume exceeded three times its median over the previous 26 weeks."""
    return volume.detect_spikes(
        series.weekly_volumes(*read_tables(spark, data_dir, FACT, DIM_DATE))
    )


def sector_turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traded value by year, sector and industry, with subtotals."""
    return volume.turnover_rollup(*read_tables(spark, data_dir, *MART_TABLES))


def market_cap_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies by market cap within each sector, with cumulative shares to show concentration."""
    return sectors.rank_by_market_cap(read_table(spark, data_dir, DIM_COMPANY))


def capped_index_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market-cap weights per sector, capped at five times the equal weight."""
    return sectors.capped_weights(read_table(spark, data_dir, DIM_COMPANY))


def sector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a weekly index per sector, weighted by market cap."""
    return sectors.index_levels(*_read_returns_and_companies(spark, data_dir))


def link_company_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stored and staged symbols by issuer, linking them through shared company names."""
    tables = read_tables(spark, data_dir, DIM_COMPANY, COMPANY_INFO)
    return issuers.link_listings(
        union_all(table.select("symbol", "company_name") for table in tables)
    )


def backtest_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest momentum quintile portfolios, rebalanced weekly on the past year's performance."""
    return portfolios.momentum_backtest(_read_closes(spark, data_dir))


def minimum_risk_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watch list's minimum-variance portfolio, with the equal-weight volatility as a baseline."""
    universe = read_table(spark, data_dir, SYMBOL_UNIVERSE)
    return portfolios.minimum_variance_portfolios(
        universe, *_read_returns_and_companies(spark, data_dir)
    )


def _read_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.weekly_closes(*read_tables(spark, data_dir, FACT, DIM_DATE))


def _read_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.weekly_returns(*read_tables(spark, data_dir, FACT, DIM_DATE))


def _read_returns_and_companies(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    facts, companies, dates = read_tables(spark, data_dir, *MART_TABLES)
    return series.weekly_returns(facts, dates), companies
