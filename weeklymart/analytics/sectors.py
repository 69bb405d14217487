"""Sector analytics: market-cap rankings, index weights and weekly index levels.

Sectors are skewed (one may contain a third of all companies), so company rows are never windowed by sector alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weeklymart.operators.joins import join_lookup
from weeklymart.operators.running import running_sums
from weeklymart.sources.scratch import materialize

BASE_LEVEL = 100


def rank_by_market_cap(companies: DataFrame) -> DataFrame:
    """Return each symbol's market-cap rank, share and cumulative share (largest first, ties included) in its sector.

    Symbols are deduplicated to the lowest `company_id` with a positive market cap. Null sectors form their own group.
    """
    deduped = (
        companies.filter(F.isnotnull("symbol") & (F.col("market_cap") > 0))
        .groupBy("symbol")
        .agg(F.min_by(F.struct("sector", "market_cap"), "company_id").alias("first"))
    )
    # Wrap the sector in a struct to make the join key null-safe.
    symbols = materialize(
        deduped.select("symbol", "first.*", F.struct("first.sector").alias("group")),
        "symbols",
    )
    levels = _cumulative_cap_levels(symbols, "group")
    return join_lookup(symbols, levels, ["group", "market_cap"]).select(
        "symbol",
        "sector",
        "market_cap",
        (F.col("members_above") + 1).alias("cap_rank"),
        _share_of_sector(F.col("market_cap")).alias("cap_share"),
        _share_of_sector(F.col("cap_so_far")).alias("cumulative_share"),
    )


def capped_weights(companies: DataFrame, limit_multiple: int = 5) -> DataFrame:
    """Compute market-cap weights per sector, capped at `limit_multiple` times the equal weight.

    Iteratively redistributing the excess weight has a closed form. Fixing the k largest members at the limit gives a
    factor that scales the others to fill the remaining weight, and the final factor is the maximum over all k.
    """
    members = _index_members(companies)
    limit = limit_multiple / F.col("sector_members")
    raw_weight = _share_of_sector(F.col("market_cap"))
    remaining_weight = (
        F.col("sector_members") - limit_multiple * F.col("members_above")
    ) / F.col("sector_members")
    sector_factors = (
        _cumulative_cap_levels(members, "sector")
        .groupBy("sector", "sector_members", "sector_cap")
        .agg(
            F.max(
                remaining_weight
                / _share_of_sector(F.col("sector_cap") - F.col("cap_above"))
            ).alias("factor")
        )
    )
    return join_lookup(
        members, materialize(sector_factors, "sector-factors"), ["sector"]
    ).select(
        "company_id",
        "sector",
        limit.alias("weight_limit"),
        raw_weight.alias("raw_weight"),
        F.least(limit, raw_weight * F.col("factor")).alias("capped_weight"),
    )


def index_levels(returns: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute the market-cap-weighted return per sector and week, and compound it from a base level of 100."""
    cap = F.col("market_cap").cast("double")
    growth = F.product(1 + F.col("sector_return")).over(
        Window.partitionBy("sector").orderBy("week_start")
    )
    return (
        returns.join(_index_members(companies), "company_id")
        .groupBy("sector", "week_start")
        .agg(
            F.count("*").alias("members"),
            (F.sum(F.col("weekly_return") * cap) / F.sum(cap)).alias("sector_return"),
        )
        .withColumn("index_level", BASE_LEVEL * growth)
    )


def _index_members(companies: DataFrame) -> DataFrame:
    members = companies.filter(F.isnotnull("sector") & (F.col("market_cap") > 0))
    return members.select("company_id", "sector", "market_cap")


def _sum_market_cap() -> Column:
    return F.sum(F.col("market_cap").cast("decimal(28)"))


def _share_of_sector(cap: Column) -> Column:
    return cap.cast("double") / F.col("sector_cap").cast("double")


def _cumulative_cap_levels(members: DataFrame, sector_col: str) -> DataFrame:
    """Return exclusive, inclusive and sector totals of member count and cap, per sector and distinct market cap."""
    totals = members.groupBy(sector_col).agg(
        F.count("*").alias("sector_members"), _sum_market_cap().alias("sector_cap")
    )
    # Materialize the totals so their small size is known and the join avoids shuffling the members.
    levels = (
        join_lookup(members, materialize(totals, "sector-totals"), [sector_col])
        .groupBy(sector_col, "sector_members", "sector_cap", "market_cap")
        .agg(F.count("*").alias("level_members"), _sum_market_cap().alias("level_cap"))
        .withColumn("descending_cap", -F.col("market_cap"))
    )
    sums = {"members_so_far": F.col("level_members"), "cap_so_far": F.col("level_cap")}
    return running_sums(levels, sums, ["descending_cap"], [sector_col]).withColumns(
        {
            "members_above": F.col("members_so_far") - F.col("level_members"),
            "cap_above": F.col("cap_so_far") - F.col("level_cap"),
        }
    )
