"""Distributed running sums and maxima for ordered data that is too large for one task.

Rows are range-partitioned into buckets of similar size. Each bucket is aggregated in its own window and then combined
with the total of the preceding buckets, so that no task has to process a whole table or a whole group.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weeklymart.sources.scratch import materialize


def running_sums(
    df: DataFrame,
    values: Mapping[str, Column],
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum per group for each of `values`. Rows must be unique on `group_by` plus `order_by`."""
    return _running_aggregate(
        df,
        values,
        order_by,
        group_by,
        F.sum,
        lambda local_sum, offset: local_sum + F.coalesce(offset, F.lit(0)),
    )


def running_maxima(
    df: DataFrame,
    values: Mapping[str, Column],
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Like `running_sums`, but add the cumulative maximum, ignoring nulls."""
    return _running_aggregate(df, values, order_by, group_by, F.max, F.greatest)


def _running_aggregate(
    df: DataFrame,
    values: Mapping[str, Column],
    order_by: Sequence[str],
    group_by: Sequence[str],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    # Spark resamples range bounds in every job, so materialize the buckets to keep both reads consistent.
    partitioned = df.repartitionByRange(*group_by, *order_by).withColumn(
        "bucket", F.spark_partition_id()
    )
    bucketed = materialize(partitioned, "buckets")
    bucket_key = [*group_by, "bucket"]

    # This window runs over bucket totals, so a group has at most one row per bucket.
    preceding_window = (
        Window.partitionBy(*group_by)
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals = F.struct(
        *(aggregate(F.col(name)).over(preceding_window).alias(name) for name in values)
    )
    bucket_offsets = (
        bucketed.groupBy(*bucket_key)
        .agg(*(aggregate(value).alias(name) for name, value in values.items()))
        .select(
            F.struct(*bucket_key).alias("cell"),
            preceding_totals.alias("earlier"),
            F.count("*").over(preceding_window).alias("cells"),
        )
        .filter(F.col("cells") > 0)
    )

    running_window = (
        Window.partitionBy(*bucket_key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_totals = bucketed.withColumns(
        {name: aggregate(value).over(running_window) for name, value in values.items()}
    )
    combined_cols = (
        combine(F.col(name), F.col(f"earlier.{name}")).alias(name) for name in values
    )
    # Only one group can span each bucket boundary, so at most one row per bucket is broadcast.
    return local_totals.join(
        F.broadcast(bucket_offsets), F.struct(*bucket_key) == F.col("cell"), "left"
    ).select(*df.columns, *combined_cols)
