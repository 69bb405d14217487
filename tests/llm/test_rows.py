"""Tests for seeded sampling and for applying per-row copy counts to documents."""

from collections import Counter

from pyspark.sql import functions as F

from tests.llm.support import table
from tests.support import collect_sorted_rows
from weeklymart.llm.rows import identity, seeded_sample, select_rows_by_identity
from weeklymart.sources.scratch import materialize


def test_seeded_sample_is_bounded_and_independent_of_partitioning(spark):
    first, second = (
        collect_sorted_rows(
            seeded_sample(spark.range(5_000, numPartitions=n), "id", 50, 1)
        )
        for n in (1, 7)
    )
    assert (
        first == second
        and len(first) == 50
        and seeded_sample(spark.range(9), "id", 50, 1).count() == 9
    )


def test_select_rows_shuffles_each_join_side_once(spark_as_if_large):
    documents = table(spark_as_if_large, "documents", [(0, "a"), (2, "b"), (2, None)])
    copy_counts = materialize(
        documents.select(identity(), F.col("doc_id").alias("copies")), "wanted"
    )
    selected = select_rows_by_identity(documents, identity(), copy_counts)
    assert (
        selected._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2
    )
    assert (
        collect_sorted_rows(selected, "doc_id", "text")
        == [(2, None)] * 2 + [(2, "b")] * 2
    )


def test_select_rows_avoids_shuffle_when_few_rows_change(spark):
    documents = table(spark, "documents", [(0, "a"), (1, "b"), (2, None)])
    selected = select_rows_by_identity(
        documents,
        identity(),
        documents.select(identity(), F.col("doc_id").alias("copies")),
    )
    assert (
        "Exchange hashpartitioning"
        not in selected._jdf.queryExecution().executedPlan().toString()
    )
    assert collect_sorted_rows(selected, "doc_id", "text") == [
        (1, "b"),
        (2, None),
        (2, None),
    ]


def test_select_rows_spreads_copies_of_skewed_key_across_partitions(spark_as_if_large):
    null_id = F.lit(None).cast("long").alias("doc_id")
    documents = spark_as_if_large.range(4_000, numPartitions=8).select(
        null_id, F.lit("same").alias("text"), "id"
    )
    selected = select_rows_by_identity(
        documents,
        identity(),
        documents.select(identity(), (1 + F.col("id") % 2).alias("copies")),
    )
    rows = selected.select("id", F.spark_partition_id()).collect()
    assert Counter(Counter(row_id for row_id, _ in rows).values()) == {
        1: 2_000,
        2: 2_000,
    }
    assert (
        max(Counter(partition_id for _, partition_id in rows).values())
        < len(rows) * 0.6
    )
