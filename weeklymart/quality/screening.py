"""Quarantine invalid staged rows before they reach the mart, where an insert-only merge would make them permanent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weeklymart.functions.conditions import first_matching_label
from weeklymart.functions.numbers import first_violated_bar_rule
from weeklymart.operators.joins import flag_matched
from weeklymart.schemas import (
    COMPANY_INFO,
    QUARANTINED_PRICES,
    QUARANTINED_PROFILES,
    STOCK_INFO,
    WAITING_PRICES,
    Table,
)
from weeklymart.session import run_concurrently
from weeklymart.sources.store import Part, TableStore


def null_price_key_reason() -> Column:
    """Return a reason column naming which parts of a price's natural key are null, or null if neither is."""
    is_symbol_null = F.isnull("symbol")
    is_date_null = F.isnull("week_date")
    return first_matching_label(
        {
            "null_both": is_symbol_null & is_date_null,
            "null_symbol": is_symbol_null,
            "null_date": is_date_null,
        }
    )


def null_profile_key_reason() -> Column:
    """Return a reason column that is `null_symbol` if a profile's natural key (its symbol) is null, otherwise null."""
    return F.when(F.isnull("symbol"), "null_symbol")


def quarantine_null_keys(staging: TableStore) -> None:
    """Move rows with a null natural key from both staging tables to quarantine; they would never match in a merge."""
    run_concurrently(
        staging.spark,
        lambda: _quarantine_rows(
            staging, STOCK_INFO, QUARANTINED_PRICES, null_price_key_reason()
        ),
        lambda: _quarantine_rows(
            staging, COMPANY_INFO, QUARANTINED_PROFILES, null_profile_key_reason()
        ),
    )


def quarantine_invalid_bars(staging: TableStore) -> None:
    """Move invalid bars from the price staging table to quarantine, each with the first rule it violates."""
    _quarantine_rows(staging, STOCK_INFO, QUARANTINED_PRICES, first_violated_bar_rule())


def write_validated_rows(
    store: TableStore,
    df: DataFrame,
    valid_table: Table,
    quarantine_table: Table,
    reason: Column,
) -> list[Part]:
    """Write rows with a `reason` to `quarantine_table` and others to `valid_table` in one pass, partitioned by run."""
    table_name = F.when(F.isnull("reason"), valid_table.name).otherwise(
        quarantine_table.name
    )
    return store.write_split(
        df.withColumn("reason", reason), table_name, run=F.col("run_no")
    )


def write_validated_prices(
    store: TableStore, prices: DataFrame, companies: DataFrame, reason: Column
) -> list[Part]:
    """Like `write_validated_rows`, but route valid prices whose symbol is not in `companies` to `WAITING_PRICES`."""
    flagged_prices = flag_matched(
        prices, companies, ["symbol"], "has_company"
    ).withColumn("reason", reason)
    routing_rules = {
        QUARANTINED_PRICES.name: F.isnotnull("reason"),
        WAITING_PRICES.name: ~F.col("has_company"),
    }
    return store.write_split(
        flagged_prices,
        first_matching_label(routing_rules, otherwise=STOCK_INFO.name),
        run=F.col("run_no"),
    )


def _quarantine_rows(
    staging: TableStore, table: Table, quarantine_table: Table, reason: Column
) -> None:
    staged_parts = staging.parts(table)
    staging.publish(
        write_validated_rows(
            staging, staging.read(table, staged_parts), table, quarantine_table, reason
        ),
        staged_parts,
    )
