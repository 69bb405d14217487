"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same column names, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def evaluate_once(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add an expensive column via a one-element generator, so it is not inlined into every filter that uses it."""
    return df.withColumn(col_name, F.explode(F.array(expr)))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. It uses file sizes and overestimates after joins."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame, compression_ratio: int = 1) -> bool:
    """Whether `packing` times the rows' estimate is within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) * compression_ratio <= threshold


def with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join. Spark estimates size from files, which can be far smaller than the data in memory."""
    return df.hint("merge")


def split_bytes(spark: SparkSession) -> int:
    """Return the session's maximum input split size in bytes."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def repartition_small_input(df: DataFrame, key: str) -> DataFrame:
    """Repartition input with too few splits so that CPU-heavy work uses all cores. Large input is not shuffled."""
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key)
        if estimated_bytes(df) < num_cores * split_bytes(spark)
        else df
    )
