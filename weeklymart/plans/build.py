"""Initial load: create or replace the star schema from the staging tables or directly from the CSV stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weeklymart.feeds import FEEDS
from weeklymart.operators.star import (
    join_prices_to_dimensions,
    new_company_rows,
    new_date_rows,
)
from weeklymart.plans.staging import (
    copy_stage,
    get_loaded_files_table,
    get_rejected_records_table,
    get_staged_batch,
)
from weeklymart.schemas import (
    AUDITED_DIM_COMPANY,
    AUDITED_FACT,
    DIM_COMPANY,
    DIM_DATE,
    MART_TABLES,
)
from weeklymart.session import run_concurrently
from weeklymart.sources.store import Part, TableStore
from weeklymart.sources.years import write_by_year


def create_mart(spark: SparkSession, stage: str, mart: str) -> None:
    """Run a full refresh from the CSV stage: replace both staging tables, stored alongside the mart, then the mart."""
    store = TableStore(spark, mart)
    tables_to_reset = [
        table
        for feed in FEEDS
        for table in (
            feed.staging,
            get_loaded_files_table(feed),
            get_rejected_records_table(feed),
        )
    ]
    store.publish(retired=store.parts(*tables_to_reset))
    copy_stage(spark, stage, mart)
    staged = get_staged_batch(store)
    build_mart(store, staged.prices, staged.profiles)


def build_mart(mart: TableStore, prices: DataFrame, profiles: DataFrame) -> None:
    """Replace all three tables atomically, so that readers never see new dimension ids with old facts."""
    old_parts = mart.parts(*MART_TABLES)
    dimension_parts = run_concurrently(
        mart.spark,
        lambda: _write_dates(mart, prices),
        lambda: _write_companies(mart, profiles),
    )
    facts = join_prices_to_dimensions(
        prices,
        mart.read(DIM_COMPANY, dimension_parts),
        mart.read(DIM_DATE, dimension_parts),
    )
    mart.publish(
        [*dimension_parts, *write_by_year(mart, AUDITED_FACT, facts)], old_parts
    )


def build_date_dimension(mart: TableStore, prices: DataFrame) -> None:
    """Create or replace only the date dimension, with one row per distinct staged date, including null."""
    mart.publish([_write_dates(mart, prices)], mart.parts(DIM_DATE))


def build_company_dimension(mart: TableStore, profiles: DataFrame) -> None:
    """Create or replace only the company dimension, with one row per distinct staged profile."""
    mart.publish([_write_companies(mart, profiles)], mart.parts(DIM_COMPANY))


def _write_dates(mart: TableStore, prices: DataFrame) -> Part:
    return mart.write(
        DIM_DATE, new_date_rows(prices, stored=mart.read(DIM_DATE, parts=[]))
    )


def _write_companies(mart: TableStore, profiles: DataFrame) -> Part:
    return mart.write(
        AUDITED_DIM_COMPANY,
        new_company_rows(profiles, stored=mart.read(DIM_COMPANY, parts=[])),
    )
