"""Company profile history (SCD Type 2), which the insert-only dimension does not track."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weeklymart.operators.asof import join_as_of
from weeklymart.operators.latest import max_row_per_key
from weeklymart.schemas import PROFILE_ATTRIBUTES, PROFILE_TYPES, Table
from weeklymart.sources.store import TableStore

COMPANY_HISTORY = Table(
    "company_history",
    {"symbol": "string", "version_no": "bigint"}
    | PROFILE_TYPES
    | {"from_run": "int", "until_run": "int", "is_current": "boolean"},
)


def write_company_history(target: TableStore, profiles: DataFrame) -> DataFrame:
    """Overwrite the history table with every profile version and its effective run range, and return the table.

    Profiles are first deduplicated to the latest row per symbol and run, which bounds each window by the run count.
    """
    valid_profiles = profiles.filter(F.isnotnull("symbol"))
    latest_per_run = max_row_per_key(
        valid_profiles, ["symbol", "run_no"], ["loaded_at", *PROFILE_ATTRIBUTES]
    )
    profile = F.struct(*PROFILE_ATTRIBUTES)
    symbol_window = Window.partitionBy("symbol").orderBy("run_no")
    versions = (
        latest_per_run.withColumn(
            "is_repeat", profile.eqNullSafe(F.lag(profile).over(symbol_window))
        )
        .filter(~F.col("is_repeat"))
        .withColumns(
            {
                "version_no": F.row_number().over(symbol_window).cast("bigint"),
                "from_run": F.col("run_no"),
                "until_run": F.lead("run_no").over(symbol_window),
            }
        )
        .withColumn("is_current", F.isnull("until_run"))
    )
    return target.replace(COMPANY_HISTORY, versions)


def with_profile_as_of(prices: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add `profile_loaded_at`, `sector` and `market_cap` to each staged price using an as-of join on load time."""
    joined = join_as_of(
        prices, profiles, "symbol", "loaded_at", ["run_no", "market_cap", "sector"]
    )
    profile_loaded_at = F.col("version.loaded_at").alias("profile_loaded_at")
    return joined.select(
        *prices.columns, profile_loaded_at, "version.sector", "version.market_cap"
    )
