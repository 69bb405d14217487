"""Views over a stored mart: facts enriched with dimension columns, and rows added by a load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weeklymart.operators.star import with_company, with_date
from weeklymart.schemas import (
    AUDITED_DIM_COMPANY,
    DIM_COMPANY,
    DIM_DATE,
    FACT,
    FACT_KEY,
    Table,
)
from weeklymart.sources.store import TableStore


def enrich_facts(
    mart: TableStore,
    facts: DataFrame,
    company_columns: Sequence[str],
    date_columns: Sequence[str] = ("week_date",),
) -> DataFrame:
    """Left-join the given dimension columns onto the facts, placed after the fact key. Unmatched ids yield nulls.

    The company dimension's `run_no` is available as `company_run`.
    """
    companies = mart.read(AUDITED_DIM_COMPANY).withColumnRenamed(
        "run_no", "company_run"
    )
    facts_with_dates = with_date(facts, mart.read(DIM_DATE), date_columns, "left")
    non_key_columns = [column for column in facts.columns if column not in FACT_KEY]
    enriched = with_company(facts_with_dates, companies, company_columns, "left")
    return enriched.select(*FACT_KEY, *company_columns, *date_columns, *non_key_columns)


def compute_totals_by_symbol(mart: TableStore) -> DataFrame:
    """Return each company symbol's dimension row count, fact count, distinct date id count and latest week."""
    companies_by_symbol = (
        mart.read(DIM_COMPANY).filter(F.isnotnull("symbol")).groupBy("symbol")
    )
    fact_totals = (
        enrich_facts(mart, mart.read(FACT), ["symbol"])
        .groupBy("symbol")
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_distinct("date_id").alias("date_ids"),
            F.max("week_date").alias("last_week"),
        )
    )
    symbol_totals = companies_by_symbol.agg(F.count("*").alias("company_rows")).join(
        fact_totals, "symbol", "left"
    )
    return symbol_totals.fillna(0, ["fact_rows", "date_ids"])


def read_added_rows(mart: TableStore, table: Table, *batches: str) -> DataFrame:
    """Read the rows added to a table by the given batches, scanning only those batches' folders."""
    return mart.read(
        table, [part for batch in batches for part in mart.parts(table, batch=batch)]
    )


def read_with_is_new_flag(mart: TableStore, table: Table, batch: str) -> DataFrame:
    """Read the full table, with `is_new` set to true for rows added by `batch`."""
    added_parts = mart.parts(table, batch=batch)
    other_rows = mart.read(
        table, [part for part in mart.parts(table) if part not in added_parts]
    )
    return other_rows.withColumn("is_new", F.lit(False)).union(
        mart.read(table, added_parts).withColumn("is_new", F.lit(True))
    )
