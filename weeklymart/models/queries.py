"""Model entry points that take a SparkSession and the data directory containing the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weeklymart.models import anomalies, sectors, splits, styles, volatility, volume
from weeklymart.models.evaluation import store_with_report
from weeklymart.operators import series
from weeklymart.schemas import (
    DIM_COMPANY,
    DIM_DATE,
    FACT,
    MART_TABLES,
    STOCK_INFO,
    Table,
)
from weeklymart.sources.store import TableStore
from weeklymart.sources.tables import read_table, read_tables, create_scratch_store


def classify_sector(
    spark: SparkSession, data_dir: str, reports: str | None = None
) -> DataFrame:
    """Predict each company's sector from its description.

    The predictions and their held-out accuracy are written to `reports`, which defaults to the scratch directory.
    """
    predictions = sectors.predict_sectors(read_table(spark, data_dir, DIM_COMPANY))
    return store_with_report(
        _open_store(spark, reports),
        "predicted_sectors",
        predictions,
        sectors.held_out_accuracy,
    )


def forecast_volume(
    spark: SparkSession, data_dir: str, reports: str | None = None
) -> DataFrame:
    """Forecast volume one week ahead, from 2024 onward.

    The forecasts, their error and the naive baseline's error are written to `reports`, which defaults to the scratch
    directory.
    """
    forecasts = volume.forecast_log_volumes(
        series.weekly_volumes(*read_tables(spark, data_dir, FACT, DIM_DATE))
    )
    return store_with_report(
        _open_store(spark, reports),
        "volume_forecasts",
        forecasts,
        volume.forecast_errors,
    )


def fit_volatility_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's GARCH(1,1) parameters and next week's volatility forecast."""
    return volatility.fit_garch(
        series.weekly_returns(*read_tables(spark, data_dir, FACT, DIM_DATE))
    )


def cluster_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies into four trading styles by median absolute weekly return and volume."""
    return styles.assign_styles(
        styles.trading_features(*read_tables(spark, data_dir, FACT, DIM_DATE))
    )


def score_price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every staged bar against its symbol's stored history and flag anomalies for review."""
    return anomalies.score_bars(*read_tables(spark, data_dir, STOCK_INFO, *MART_TABLES))


def infer_share_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published weekly history with inferred splits and split-adjusted prices and volumes."""
    bars = series.latest_weekly_bars(*read_tables(spark, data_dir, FACT, DIM_DATE))
    adjusted = splits.back_adjust(splits.find_splits(bars))
    return create_scratch_store(spark, "history").replace(
        Table("adjusted_weekly_prices", dict(adjusted.dtypes)), adjusted
    )


def _open_store(spark: SparkSession, location: str | None) -> TableStore:
    return (
        TableStore(spark, location)
        if location
        else create_scratch_store(spark, "model")
    )
