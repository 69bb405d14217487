"""Estimate load size up front with mergeable sketches, using one scan and shuffling only kilobytes per task and run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weeklymart.functions.conditions import any_null
from weeklymart.schemas import BAR_KEY

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
REGISTER_BITS = 14
# This many counters per potential heavy hitter keeps the sketch's error below 5% of `share`.
COUNTERS_PER_SYMBOL = 60
# The maximum number of counters that Spark allows.
MAX_COUNTERS = 1_000_000

_CARDINALITY_KEYS = {"symbols": ["symbol"], "weekly_keys": BAR_KEY}


def estimate_staging_cardinality(prices: DataFrame) -> DataFrame:
    """Count rows and estimate distinct symbols and weekly keys per run, plus a grand total row with a null `run_no`."""
    # Hash first to reduce a composite key to one value and to count empty symbols, which the sketch would skip.
    sketches = (
        F.hll_sketch_agg(F.xxhash64(*key_columns), REGISTER_BITS).alias(name)
        for name, key_columns in _CARDINALITY_KEYS.items()
    )
    per_run = (
        prices.filter(~any_null(*BAR_KEY))
        .groupBy("run_no")
        .agg(F.count("*").alias("row_count"), *sketches)
    )
    overall = per_run.select(
        F.lit(None),
        F.coalesce(F.sum("row_count"), F.lit(0)),
        *map(F.hll_union_agg, _CARDINALITY_KEYS),
    )
    return per_run.union(overall).withColumns(
        {name: F.hll_sketch_estimate(name) for name in _CARDINALITY_KEYS}
    )


def find_frequent_symbols(prices: DataFrame, share: float = 0.01) -> DataFrame:
    """Find each run's heavy hitters: all symbols with at least `share` of its rows, and none below half that share."""
    if not COUNTERS_PER_SYMBOL / MAX_COUNTERS <= share <= 1:
        raise ValueError(
            f"no sketch can vouch for a share of {share}; count the symbols exactly instead"
        )
    threshold = 0.75 * share
    num_counters = round(COUNTERS_PER_SYMBOL / share)
    # Upper bound on the number of symbols that can reach the threshold.
    max_candidates = int(1 / threshold) + 1
    top_k = F.call_function(
        "approx_top_k", F.col("symbol"), F.lit(max_candidates), F.lit(num_counters)
    )
    return (
        prices.filter(F.isnotnull("symbol"))
        .groupBy("run_no")
        .agg(F.count("*").alias("run_rows"), top_k.alias("top"))
        .select("run_no", F.inline("top").alias("symbol", "estimated_rows"), "run_rows")
        .filter(F.col("estimated_rows") >= threshold * F.col("run_rows"))
    )
