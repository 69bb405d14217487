"""Aggregate daily quotes into weekly bars, in both batch and streaming queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weeklymart.functions.conditions import any_null
from weeklymart.functions.dates import week_start
from weeklymart.schemas import MEASURES


def collect_weekly_quotes(quotes: DataFrame) -> DataFrame:
    """Collect deduplicated daily quotes into a date-ordered `days` array per `symbol` and `week_start`.

    Each day keeps its last received quote, with ties broken by highest id. Using one slot per weekday resolves
    corrections and duplicates in a single partial aggregation with fixed-size state, regardless of the message count.
    """
    quote = F.struct("received_at", "quote_id", "trade_date", *MEASURES)
    weekday = F.weekday("trade_date")
    latest_by_weekday = F.array(
        *(F.max(F.when(weekday == day, quote)) for day in range(7))
    )
    return (
        quotes.filter(~any_null("symbol", "trade_date"))
        .groupBy("symbol", week_start("trade_date").alias("week_start"))
        .agg(F.array_compact(latest_by_weekday).alias("days"))
    )


def quotes_to_bar(daily_quotes: Column) -> dict[str, Column]:
    """Build bar columns from a date-ordered array of quotes. Nulls are skipped; volume is null on 64-bit overflow."""
    volumes = F.array_compact(daily_quotes["stock_volume"])
    return {
        "week_date": F.array_max(daily_quotes["trade_date"]),
        "open_price": F.try_element_at(
            F.array_compact(daily_quotes["open_price"]), F.lit(1)
        ),
        "high_price": F.array_max(daily_quotes["high_price"]),
        "low_price": F.array_min(daily_quotes["low_price"]),
        "close_price": F.try_element_at(
            F.array_compact(daily_quotes["close_price"]), F.lit(-1)
        ),
        "stock_volume": F.aggregate(
            F.slice(volumes, 2, 6), F.get(volumes, 0), F.try_add
        ),
        "quote_days": F.size(daily_quotes).cast("bigint"),
    }


def roll_up_weeks(quotes: DataFrame) -> DataFrame:
    """Return one bar per symbol and week (starting Monday), dated by its last trade date."""
    return (
        collect_weekly_quotes(quotes)
        .withColumns(quotes_to_bar(F.col("days")))
        .drop("days")
    )
