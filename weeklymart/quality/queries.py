"""Entry points for the data quality reports. Each takes a Spark session and a data directory that it never modifies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weeklymart.feeds import COMPANIES, FEEDS, PRICES
from weeklymart.operators.frames import union_all
from weeklymart.plans.transform import QUARANTINED_DOCUMENTS
from weeklymart.quality import documents, mart, screening, sizing, stage, staging
from weeklymart.schemas import (
    COMPANY_INFO,
    DAILY_QUOTES,
    DIM_COMPANY,
    DIM_DATE,
    FACT,
    MART_TABLES,
    QUARANTINED_PRICES,
    QUARANTINED_PROFILES,
    STOCK_INFO,
    SYMBOL_UNIVERSE,
)
from weeklymart.sources.archive import (
    read_archived_documents,
    read_archived_stage_files,
)
from weeklymart.sources.tables import (
    read_table,
    read_tables,
    create_scratch_store,
    shallow_clone_tables,
)


def raw_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quarantine table of raw documents that cannot be converted, with their rejection reason and body."""
    invalid_documents = (
        documents.find_invalid_documents(
            read_archived_documents(spark, data_dir, feed), feed
        )
        for feed in FEEDS
    )
    return create_scratch_store(spark, "quarantine").replace(
        QUARANTINED_DOCUMENTS, union_all(invalid_documents)
    )


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw price values that cast to null, per run and field."""
    return documents.count_cast_failures(
        read_archived_documents(spark, data_dir, PRICES)
    )


def document_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in the company documents: fields added or dropped between runs."""
    return documents.detect_field_drift(
        read_archived_documents(spark, data_dir, COMPANIES)
    )


def stage_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each stage file with its total and loaded record counts, and the earlier file it duplicates, if any."""
    record_counts = (
        stage.count_records(read_archived_stage_files(spark, data_dir, feed), feed)
        for feed in FEEDS
    )
    return stage.build_load_history(union_all(record_counts))


def rejected_stage_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each CSV record rejected by the staging load, with its source file, rejection reason and raw text."""
    return union_all(
        stage.find_rejected_records(
            read_archived_stage_files(spark, data_dir, feed), feed
        )
        for feed in FEEDS
    )


def null_key_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split both staging tables into valid and null-key rows; return the null-key rows with their rejection reason."""
    store = shallow_clone_tables(spark, data_dir, STOCK_INFO, COMPANY_INFO)
    screening.quarantine_null_keys(store)
    prices = store.read(QUARANTINED_PRICES).withColumn("kind", F.lit(PRICES.kind))
    profiles = store.read(QUARANTINED_PROFILES).withColumn(
        "kind", F.lit(COMPANIES.kind)
    )
    return prices.unionByName(profiles, allowMissingColumns=True).select(
        "kind",
        "reason",
        "symbol",
        "week_date",
        "close_price",
        "company_name",
        "run_no",
        "loaded_at",
    )


def invalid_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split staged prices into valid and invalid bars; return each invalid bar with the first rule it violates."""
    store = shallow_clone_tables(spark, data_dir, STOCK_INFO)
    screening.quarantine_invalid_bars(store)
    return store.read(QUARANTINED_PRICES).drop("loaded_at")


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report staged (symbol, date) keys that a merge would insert more than once, as exact duplicates or conflicts."""
    return staging.find_duplicate_keys(read_table(spark, data_dir, STOCK_INFO))


def orphan_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report staged symbols whose prices a load would drop for having no matching company, with a suggested symbol."""
    return staging.find_orphan_symbols(
        *read_tables(spark, data_dir, STOCK_INFO, COMPANY_INFO, DIM_COMPANY)
    )


def merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the incremental load, reporting per run the staged prices that would be dropped, ignored or inserted."""
    return staging.preview_merge(
        *read_tables(spark, data_dir, STOCK_INFO, COMPANY_INFO, *MART_TABLES)
    )


def restated_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored bars that the provider has since restated, which an insert-only merge leaves stale."""
    return staging.find_restatements(
        *read_tables(spark, data_dir, STOCK_INFO, *MART_TABLES)
    )


def ignored_company_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report upstream changes to company attributes that an insert-only merge will never apply."""
    return staging.find_ignored_changes(
        *read_tables(spark, data_dir, COMPANY_INFO, DIM_COMPANY)
    )


def approx_staging_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct symbols and weekly keys in staging, per run and overall."""
    return sizing.estimate_staging_cardinality(read_table(spark, data_dir, STOCK_INFO))


def approx_heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report symbols that account for roughly 1% or more of a run's staged prices, with estimated row counts."""
    return sizing.find_frequent_symbols(read_table(spark, data_dir, STOCK_INFO))


def mart_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts, null and duplicate keys, and referential integrity violations in the stored mart."""
    return mart.compute_integrity_counts(*read_tables(spark, data_dir, *MART_TABLES))


def dates_of_year(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Return one year of the date dimension, with fact and company counts for each date."""
    return mart.compute_year_coverage(
        *read_tables(spark, data_dir, FACT, DIM_DATE), year
    )


def universe_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each watchlist symbol is current, stale, or missing its company or prices in the mart."""
    return mart.compute_freshness(
        *read_tables(spark, data_dir, SYMBOL_UNIVERSE, *MART_TABLES)
    )


def missing_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps in each company's stored series as week ranges to backfill."""
    return mart.find_missing_weeks(*read_tables(spark, data_dir, FACT, DIM_DATE))


def reconcile_weekly_with_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored weekly closes and volumes against the daily feed."""
    return mart.reconcile(*read_tables(spark, data_dir, DAILY_QUOTES, *MART_TABLES))
