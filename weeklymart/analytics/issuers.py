"""Entity resolution for issuers: link symbols across renames and share classes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weeklymart.operators.components import component_roots
from weeklymart.operators.joins import join_lookup

# Company names that are treated as missing.
PLACEHOLDER_NAMES = ("", "none", "null")


def link_listings(listings_df: DataFrame) -> DataFrame:
    """Group symbols into connected components by shared `company_name`, ignoring case and surrounding spaces.

    Each component is identified by its minimum symbol. A symbol is linked only to the minimum symbol for each of its
    names, which yields the same components as linking every pair that shares a name.
    """
    listings_df = listings_df.filter(F.isnotnull("symbol"))
    names_df = listings_df.select(
        "symbol", F.lower(F.trim("company_name")).alias("name")
    )
    names_df = names_df.filter(~F.col("name").isin(*PLACEHOLDER_NAMES))
    min_symbols_df = names_df.groupBy("name").agg(F.min("symbol").alias("first_holder"))
    edges_df = join_lookup(names_df, min_symbols_df, ["name"]).select(
        "symbol", "first_holder"
    )
    linked_df = component_roots(edges_df).toDF("symbol", "issuer_symbol")

    sizes_df = linked_df.groupBy("issuer_symbol").agg(
        (F.count("*") + 1).alias("group_size")
    )
    roots_df = listings_df.select("symbol").distinct().join(linked_df, "symbol", "anti")
    issuers_df = roots_df.withColumn("issuer_symbol", F.col("symbol")).join(
        sizes_df, "issuer_symbol", "left"
    )
    groups_df = issuers_df.fillna({"group_size": 1}).unionByName(
        join_lookup(linked_df, sizes_df, ["issuer_symbol"])
    )
    return groups_df.select("symbol", "issuer_symbol", "group_size")
