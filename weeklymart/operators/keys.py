"""Deterministic surrogate keys, generated in parallel and starting above the maximum existing key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weeklymart.operators.running import running_sums

KEY_BUCKETS = 4_096


def assign_keys(
    df: DataFrame, key_col: str, natural_key: Sequence[str], stored: DataFrame
) -> DataFrame:
    """Add a unique, unordered surrogate key above all stored keys. Rows must be unique on `natural_key`.

    Each hash bucket increments by the number of buckets, which leaves gaps but needs no row counts from other buckets.
    """
    bucket = F.pmod(F.xxhash64(*natural_key), F.lit(KEY_BUCKETS))
    row_number = (
        F.row_number()
        .over(Window.partitionBy(bucket).orderBy(*natural_key))
        .cast("bigint")
    )
    numbered = df.withColumn(key_col, (row_number - 1) * KEY_BUCKETS + bucket + 1)
    return numbered.withColumn(key_col, _offset_by_max_key(key_col, stored))


def assign_dense_keys(
    df: DataFrame, key_col: str, order_by: Sequence[str], stored: DataFrame
) -> DataFrame:
    """Add consecutive keys after the maximum stored key, ordered by `order_by`. Rows must be unique on `order_by`."""
    return running_sums(df, {key_col: F.lit(1)}, order_by).withColumn(
        key_col, _offset_by_max_key(key_col, stored)
    )


def assign_new_symbol_keys(
    prices: DataFrame, profiles: DataFrame, companies: DataFrame
) -> DataFrame:
    """Assign a dense `company_id` to each staged symbol missing from the company dimension, in code-point order."""
    staged = (
        prices.select("symbol")
        .union(profiles.select("symbol"))
        .withColumn("is_stored", F.lit(False))
    )
    all_symbols = staged.union(companies.select("symbol", F.lit(True))).filter(
        F.isnotnull("symbol")
    )
    symbols = all_symbols.groupBy("symbol").agg(
        F.bool_or("is_stored").alias("is_stored")
    )
    return assign_dense_keys(
        symbols.filter(~F.col("is_stored")).select("symbol"),
        "company_id",
        ["symbol"],
        companies,
    )


def _offset_by_max_key(key_col: str, stored: DataFrame) -> Column:
    return F.col(key_col) + stored.select(F.coalesce(F.max(key_col), F.lit(0))).scalar()
