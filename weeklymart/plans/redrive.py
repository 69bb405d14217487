"""Late-arriving dimension handling: hold prices with no company yet so the fact load's inner join won't drop them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weeklymart.functions.conditions import any_null, first_matching_label
from weeklymart.operators.joins import flag_matched, join_lookup
from weeklymart.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    COMPANY_INFO,
    STOCK_INFO,
    WAITING_PRICES,
)
from weeklymart.sources.store import Part, TableStore

# Released rows store the releasing run in `run_no`, so they can be restaged without being rewritten.
RECOVERED_PRICES = STOCK_INFO.named("recovered_prices").extended(fetched_run="int")
RESENT_PRICES = RECOVERED_PRICES.named("resent_prices")

_READY_PRICES = STOCK_INFO.extended(profile_run="int")
_DUE_PRICES = _READY_PRICES.named("due_prices")


def redrive(staging: TableStore, companies: DataFrame) -> None:
    """Defer staged prices until their company is available. Run this before each load.

    A price is held if its symbol is not in `companies` and has no profile staged in the same or an earlier run. If no
    profile is staged at all, it stays pending for a later call. Otherwise it is released in the run of the first
    profile and restaged under that run, unless that run resends the same symbol and date. All changes are committed
    atomically, so no row is released twice.
    """
    run_no = F.col("run_no")
    profile_run = F.col("profile_run")
    input_parts = staging.parts(STOCK_INFO, WAITING_PRICES)
    prices = staging.read(STOCK_INFO, input_parts).union(
        staging.read(WAITING_PRICES, input_parts)
    )
    enriched_prices = join_lookup(
        prices,
        _known_symbols(companies, staging.read(COMPANY_INFO)),
        ["symbol"],
        "left",
    )
    is_ready = any_null(*BAR_KEY) | F.col("is_stored") | (profile_run <= run_no)
    target_table = first_matching_label(
        {STOCK_INFO.name: is_ready, WAITING_PRICES.name: profile_run.isNull()},
        _DUE_PRICES.name,
    )
    parts = staging.write_split(enriched_prices, target_table, run=run_no)

    due = staging.read(_DUE_PRICES, parts).withColumns(
        {"run_no": profile_run, "fetched_run": run_no}
    )
    released = flag_matched(
        due,
        staging.read(_READY_PRICES, parts).filter(run_no == profile_run),
        BAR_KEY,
        "is_resent",
    )
    audit_table = F.when(F.col("is_resent"), RESENT_PRICES.name).otherwise(
        RECOVERED_PRICES.name
    )
    audit_parts = staging.write_split(released, audit_table, run=run_no)
    recovered_parts = (
        part for part in audit_parts if part.table == RECOVERED_PRICES.name
    )
    restaged_parts = [
        Part.of(STOCK_INFO.name, part.folder, part.partition)
        for part in recovered_parts
    ]
    processed_parts = [part for part in parts if part.table == _DUE_PRICES.name]
    staging.publish(
        [*parts, *audit_parts, *restaged_parts], [*input_parts, *processed_parts]
    )


def held_prices(staging: TableStore) -> DataFrame:
    """Return every price that was held, with its original `run_no`, its `released_run` and its `status`."""
    waiting = staging.read(WAITING_PRICES).select(
        *BAR_COLUMNS, "run_no", F.lit(None).cast("int"), F.lit("waiting")
    )
    recovered = staging.read(RECOVERED_PRICES).select(
        *BAR_COLUMNS, "fetched_run", "run_no", F.lit("recovered")
    )
    resent = staging.read(RESENT_PRICES).select(
        *BAR_COLUMNS, "fetched_run", "run_no", F.lit("resent")
    )
    return (
        waiting.union(recovered)
        .union(resent)
        .toDF(*BAR_COLUMNS, "run_no", "released_run", "status")
    )


def _known_symbols(companies: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return whether each symbol is in the dimension (`is_stored`) and, if not, its first staged `profile_run`."""
    symbol_runs = profiles.select("symbol", "run_no").unionByName(
        companies.select("symbol"), allowMissingColumns=True
    )
    is_stored = F.bool_or(F.isnull("run_no"))
    profile_run = F.when(~is_stored, F.min("run_no"))
    return symbol_runs.groupBy("symbol").agg(
        is_stored.alias("is_stored"), profile_run.alias("profile_run")
    )
