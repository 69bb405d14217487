"""Upserts, for when the latest delivery should overwrite rows stored by the insert-only load."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weeklymart.functions.conditions import any_null
from weeklymart.operators.joins import distinct_keys_with_flag, join_lookup, anti_join
from weeklymart.operators.latest import newest_prices, newest_profiles
from weeklymart.operators.star import (
    join_weeks_to_dimensions,
    new_company_rows,
    with_date,
)
from weeklymart.plans.increment import merge_dates
from weeklymart.plans.staging import get_staged_batch
from weeklymart.schemas import (
    AUDITED_DIM_COMPANY,
    AUDITED_FACT,
    BAR_KEY,
    DIM_COMPANY,
    DIM_DATE,
    FACT,
    FACT_KEY,
    PROFILE_ATTRIBUTES,
)
from weeklymart.sources.scratch import interim_table
from weeklymart.sources.store import TableStore
from weeklymart.sources.years import find_parts_for_years, write_by_year

UPSERTED_FACT = AUDITED_FACT.extended(outcome="string")
UPSERTED_DIM_COMPANY = AUDITED_DIM_COMPANY.extended(outcome="string")


def upsert_staged(spark: SparkSession, staging: str, mart: str) -> str:
    """Upsert all staged rows, profiles first, then remove them from staging. Return the batch name."""
    batch = get_staged_batch(TableStore(spark, staging))
    store = TableStore(spark, mart)
    if batch.parts:
        upsert_profiles(store, batch.profiles)
        upsert_prices(store, batch.prices)
        batch.consume()
    return batch.name


def upsert_prices(mart: TableStore, prices: DataFrame) -> DataFrame:
    """Upsert the latest staged bar for each known symbol and date, replacing all facts with the same fact key.

    Only the affected year partitions are rewritten, and they are swapped atomically. Return the resulting fact table
    with each row's `outcome`: inserted, replaced or kept.
    """
    batch = f"upsert-{uuid4().hex}"
    merge_dates(mart, prices.filter(~any_null(*BAR_KEY)), batch)
    dates = mart.read(DIM_DATE)
    keyed_prices = join_weeks_to_dimensions(
        newest_prices(prices), mart.read(DIM_COMPANY), dates
    )
    with interim_table(
        keyed_prices.select(*AUDITED_FACT.columns, "week_date"), "price-changes"
    ) as changes:
        affected_parts = find_parts_for_years(mart, FACT, changes)
        existing_facts = with_date(
            mart.read(AUDITED_FACT, affected_parts), dates, ["week_date"], "left"
        )
        rewritten_parts = write_by_year(
            mart, UPSERTED_FACT, _apply_fact_changes(existing_facts, changes)
        )

    unaffected_facts = mart.read(
        AUDITED_FACT, [part for part in mart.parts(FACT) if part not in affected_parts]
    )
    mart.publish(rewritten_parts, affected_parts, f"{batch}.facts")
    return mart.read(UPSERTED_FACT, rewritten_parts).unionByName(
        unaffected_facts.withColumn("outcome", F.lit("kept"))
    )


def upsert_profiles(mart: TableStore, profiles: DataFrame) -> DataFrame:
    """Update each company from its symbol's latest staged profile, preserving ids, and insert one row per new symbol.

    Return the resulting dimension with each row's `outcome`: inserted, updated or kept.
    """
    existing_companies = mart.read(AUDITED_DIM_COMPANY)
    with interim_table(newest_profiles(profiles), "newest-profiles") as latest_profiles:
        inserted = new_company_rows(latest_profiles, existing_companies).withColumn(
            "outcome", F.lit("inserted")
        )
        return mart.replace(
            UPSERTED_DIM_COMPANY,
            _update_company_profiles(existing_companies, latest_profiles).unionByName(
                inserted
            ),
        )


def _apply_fact_changes(facts: DataFrame, changes: DataFrame) -> DataFrame:
    unchanged_facts = anti_join(facts, changes, FACT_KEY).withColumn(
        "outcome", F.lit("kept")
    )
    return (
        changes.join(
            distinct_keys_with_flag(facts, FACT_KEY, "was_stored"), FACT_KEY, "left"
        )
        .withColumn(
            "outcome", F.when(F.col("was_stored"), "replaced").otherwise("inserted")
        )
        .drop("was_stored")
        .unionByName(unchanged_facts)
    )


def _update_company_profiles(
    companies: DataFrame, latest_profiles: DataFrame
) -> DataFrame:
    attributes = F.struct(*PROFILE_ATTRIBUTES)
    incoming_attributes = F.col("offered")
    updates = latest_profiles.select(
        "symbol", attributes.alias("offered"), F.col("run_no").alias("offered_run")
    )
    has_changed = incoming_attributes.isNotNull() & ~incoming_attributes.eqNullSafe(
        attributes
    )
    updated = join_lookup(companies, updates, ["symbol"], "left").withColumns(
        {
            "current": F.coalesce(incoming_attributes, attributes),
            "run_no": F.when(has_changed, F.col("offered_run")).otherwise(
                F.col("run_no")
            ),
            "outcome": F.when(has_changed, "updated").otherwise("kept"),
        }
    )
    return updated.select("company_id", "symbol", "current.*", "run_no", "outcome")
