"""Incremental load: insert-only merges of staged rows into the existing mart, dimensions first.

Each merge is a step of a named batch and is skipped if it is already committed. Surrogate keys therefore stay stable,
and a restart resumes at the interrupted step. Intermediate tables are dropped at the end of each step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weeklymart.operators.star import new_company_rows, new_date_rows, new_fact_rows
from weeklymart.plans.staging import (
    StagedBatch,
    get_staged_batch,
    get_staged_batches_by_run,
)
from weeklymart.schemas import (
    AUDITED_DIM_COMPANY,
    AUDITED_FACT,
    DIM_COMPANY,
    DIM_DATE,
    FACT,
)
from weeklymart.session import run_concurrently
from weeklymart.sources.store import Part, TableStore
from weeklymart.sources.years import find_parts_for_years, write_by_year


def load_staged(spark: SparkSession, staging: str, mart: str) -> str:
    """Merge all staged rows as one batch, remove them from staging, and return the batch name."""
    batch = get_staged_batch(TableStore(spark, staging))
    if batch.parts:
        _load_batch(TableStore(spark, mart), batch)
    return batch.name


def load_staged_runs(spark: SparkSession, staging: str, mart: str) -> list[str]:
    """Merge the staged runs in order and return the batch names. The earliest run to supply a week takes precedence.

    Each run is removed from staging as soon as it completes, so a restart resumes at the first unfinished run.
    """
    mart_store = TableStore(spark, mart)
    batches = get_staged_batches_by_run(TableStore(spark, staging))
    for batch in batches:
        _load_batch(mart_store, batch)
    return [batch.name for batch in batches]


def merge_dimensions(mart: TableStore, batch: StagedBatch) -> None:
    """Merge a batch's new dates and companies into the dimensions, assigning their surrogate keys."""
    run_concurrently(
        mart.spark,
        lambda: merge_dates(mart, batch.prices, batch.name),
        lambda: merge_companies(mart, batch.profiles, batch.name),
    )


def merge_dates(mart: TableStore, prices: DataFrame, batch: str) -> None:
    """Insert the distinct dates that are missing from the date dimension."""
    if not mart.is_published(step := f"{batch}.dates"):
        mart.publish(
            mart.write_if_any(DIM_DATE, new_date_rows(prices, mart.read(DIM_DATE))),
            batch=step,
        )


def merge_companies(mart: TableStore, profiles: DataFrame, batch: str) -> None:
    """Insert the distinct profiles of new symbols into the company dimension; existing symbols are never updated."""
    if not mart.is_published(step := f"{batch}.companies"):
        new_companies = new_company_rows(profiles, mart.read(DIM_COMPANY))
        mart.publish(mart.write_if_any(AUDITED_DIM_COMPANY, new_companies), batch=step)


def merge_facts(mart: TableStore, prices: DataFrame, batch: str) -> None:
    """Insert the prices that match both dimensions and whose (company_id, date_id) is not yet in the fact table."""
    if not mart.is_published(step := f"{batch}.facts"):
        mart.publish(write_new_facts(mart, prices), batch=step)


def write_new_facts(mart: TableStore, prices: DataFrame) -> list[Part]:
    """Write the rows `merge_facts` inserts without publishing them, so the caller can commit them with other changes.

    The fact table scan is limited to the keys of the staged years and companies.
    """
    dimension_parts = mart.parts(DIM_COMPANY, DIM_DATE)
    companies = mart.read(DIM_COMPANY, dimension_parts)
    dates = mart.read(DIM_DATE, dimension_parts)
    existing_facts = mart.read(FACT, find_parts_for_years(mart, FACT, prices))
    return write_by_year(
        mart, AUDITED_FACT, new_fact_rows(prices, companies, dates, existing_facts)
    )


def _load_batch(mart: TableStore, batch: StagedBatch) -> None:
    merge_dimensions(mart, batch)
    merge_facts(mart, batch.prices, batch.name)
    batch.consume()
