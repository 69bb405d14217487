"""Deduplicate to one row per key using aggregation, so that hot keys are reduced before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weeklymart.functions.conditions import any_null
from weeklymart.schemas import BAR_KEY, MEASURES, PROFILE_ATTRIBUTES


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each key with the `order_by` columns of its maximum row: nulls lowest, NaN highest, text by code point."""
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*order_by)).alias("winner"))
        .select(*keys, "winner.*")
    )


def newest_prices(prices: DataFrame, id_cols: Sequence[str] = ()) -> DataFrame:
    """Return the latest staged bar per non-null symbol and date, ranked by run, load time, then highest measures.

    Any `id_cols` already on the prices are added to the deduplication key.
    """
    return max_row_per_key(
        prices.filter(~any_null(*BAR_KEY)),
        [*id_cols, *BAR_KEY],
        ["run_no", "loaded_at", *MEASURES],
    )


def newest_profiles(profiles: DataFrame) -> DataFrame:
    """Return the latest staged profile per non-null symbol, ranked by run, load time, then highest attribute values."""
    return max_row_per_key(
        profiles.filter(F.isnotnull("symbol")),
        ["symbol"],
        ["run_no", "loaded_at", *PROFILE_ATTRIBUTES],
    )
