"""Validated incremental load that quarantines null keys and invalid bars, deduplicates, and retains orphan prices."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from weeklymart.functions.numbers import first_violated_bar_rule
from weeklymart.operators.latest import newest_prices, newest_profiles
from weeklymart.plans.increment import merge_companies, merge_dates, write_new_facts
from weeklymart.plans.staging import StagedBatch
from weeklymart.quality.screening import (
    null_price_key_reason,
    null_profile_key_reason,
    write_validated_prices,
)
from weeklymart.schemas import (
    DIM_COMPANY,
    QUARANTINED_PROFILES,
    STAGING_TABLES,
    STOCK_INFO,
    WAITING_PRICES,
)
from weeklymart.session import run_concurrently
from weeklymart.sources.scratch import interim_table
from weeklymart.sources.store import TableStore


def load_screened(spark: SparkSession, staging: str, mart: str) -> str:
    """Merge all staged and pending rows as one insert-only batch, adding at most one row per natural key.

    Rows with a null key and invalid bars are quarantined, and prices with no matching company are held for a later
    load. The remaining rows are deduplicated to the latest record per key. Returns the batch name.
    """
    staging_store = TableStore(spark, staging)
    mart_store = TableStore(spark, mart)
    batch = StagedBatch(
        staging_store, tuple(staging_store.parts(*STAGING_TABLES, WAITING_PRICES))
    )
    if not batch.parts:
        return batch.name
    prices = batch.prices.union(staging_store.read(WAITING_PRICES, batch.parts))
    reject_reason = F.coalesce(null_price_key_reason(), first_violated_bar_rule())
    run_concurrently(
        spark,
        lambda: merge_dates(
            mart_store, prices.filter(reject_reason.isNull()), batch.name
        ),
        lambda: merge_companies(
            mart_store, newest_profiles(batch.profiles), batch.name
        ),
    )

    # Always rerun this step on restart: companies may have arrived in the meantime, leaving fewer prices to hold.
    parts = write_validated_prices(
        staging_store, prices, mart_store.read(DIM_COMPANY), reject_reason
    )
    with interim_table(
        newest_prices(staging_store.read(STOCK_INFO, parts)), "newest-prices"
    ) as latest_prices:
        if fact_parts := write_new_facts(mart_store, latest_prices):
            mart_store.publish(fact_parts, batch=f"{batch.name}.facts-{uuid4().hex}")

    invalid_profiles = batch.profiles.withColumn(
        "reason", null_profile_key_reason()
    ).filter(F.isnotnull("reason"))
    merged_parts = [part for part in parts if part.table == STOCK_INFO.name]
    staging_store.publish(
        [*parts, staging_store.write(QUARANTINED_PROFILES, invalid_profiles)],
        [*batch.parts, *merged_parts],
    )
    return batch.name
