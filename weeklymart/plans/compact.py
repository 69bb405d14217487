"""Compaction: remove the duplicate companies, duplicate facts and superseded partial-week bars of insert-only loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weeklymart.functions.conditions import first_matching_label
from weeklymart.functions.dates import week_start
from weeklymart.operators.joins import join_lookup
from weeklymart.operators.star import with_company, with_date
from weeklymart.schemas import (
    AUDITED_DIM_COMPANY,
    AUDITED_FACT,
    DIM_COMPANY,
    DIM_DATE,
    FACT,
    MEASURES,
)
from weeklymart.session import run_concurrently
from weeklymart.sources.store import TableStore
from weeklymart.sources.years import write_by_year

COMPACTED_FACT = AUDITED_FACT.extended(rows_merged="bigint")
QUARANTINED_FACTS = AUDITED_FACT.named("set_aside_facts").extended(reason="string")
# `kept_id` is the surviving company id that a removed row's facts were remapped to; null for a row without a symbol.
QUARANTINED_COMPANIES = AUDITED_DIM_COMPANY.named("set_aside_companies").extended(
    kept_id="bigint"
)


def compact(mart: TableStore) -> None:
    """Deduplicate the mart, keeping the lowest company id per symbol and the latest fact per company and week.

    Duplicate companies and rows missing a symbol or date are quarantined. The operation is atomic and idempotent.
    """
    old_parts = mart.parts(DIM_COMPANY, FACT)
    companies = mart.read(AUDITED_DIM_COMPANY, old_parts)
    surviving_ids = companies.groupBy("symbol").agg(
        F.min("company_id").alias("kept_id")
    )
    company_parts = mart.write_split(
        join_lookup(companies, surviving_ids, ["symbol"], "left"),
        F.when(F.col("company_id") == F.col("kept_id"), DIM_COMPANY.name).otherwise(
            QUARANTINED_COMPANIES.name
        ),
    )

    surviving_companies = mart.read(
        QUARANTINED_COMPANIES.named(DIM_COMPANY.name), company_parts
    )
    id_mapping = surviving_companies.union(
        mart.read(QUARANTINED_COMPANIES, company_parts)
    )
    dated_facts = with_date(
        mart.read(COMPACTED_FACT, old_parts), mart.read(DIM_DATE), ["week_date"], "left"
    )
    reason = first_matching_label(
        {"no_symbol": F.isnull("kept_id"), "no_date": F.isnull("week_date")}
    )
    facts = with_company(dated_facts, id_mapping, ["kept_id"], "left").withColumn(
        "reason", reason
    )
    compacted = _deduplicate_weekly_facts(facts.dropna(subset=["kept_id", "week_date"]))
    fact_parts, quarantine_part = run_concurrently(
        mart.spark,
        lambda: write_by_year(mart, COMPACTED_FACT, compacted),
        lambda: mart.write(QUARANTINED_FACTS, facts.filter(F.isnotnull("reason"))),
    )
    mart.publish([*company_parts, *fact_parts, quarantine_part], old_parts)


def _deduplicate_weekly_facts(facts: DataFrame) -> DataFrame:
    # Bitwise NOT reverses the date id's sort order, so that max() breaks ties by the lowest id.
    sort_key = F.struct(
        "week_date",
        *MEASURES,
        F.bitwise_not("date_id").alias("descending_id"),
        "date_id",
        "run_no",
    )
    return (
        facts.groupBy("kept_id", week_start("week_date"))
        .agg(
            F.max(sort_key).alias("winner"),
            F.sum(F.coalesce("rows_merged", F.lit(1))).alias("rows_merged"),
        )
        .select(F.col("kept_id").alias("company_id"), "winner.*", "rows_merged")
    )
