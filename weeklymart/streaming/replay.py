"""Replay a stored table as a file stream, for backfills and test runs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weeklymart.schemas import Table
from weeklymart.session import default_settings, get_task_count
from weeklymart.sources.files import FileSystemClient
from weeklymart.sources.scratch import new_scratch_folder
from weeklymart.sources.tables import read_table, create_scratch_store
from weeklymart.sources.watch import read_table_stream

REPLAY_BATCHES = 3


def compute_files_per_batch(file_count: int) -> int:
    """Return the number of files per micro-batch for a replay of `file_count` files."""
    return max(1, ceil(file_count / REPLAY_BATCHES))


def use_cluster_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily use one task per core for file listing and shuffle/state partitions, unless set in the session.

    This is safe for a replay, whose streaming state never has to outlive the cluster it runs on.
    """
    config_keys = (
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        "spark.sql.shuffle.partitions",
    )
    return default_settings(
        spark, dict.fromkeys(config_keys, str(get_task_count(spark)))
    )


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    partition_by: Column | str = "run_no",
) -> DataFrame:
    """Stream the whole table over several micro-batches, from files split by `partition_by`, in no guaranteed order."""
    replay_dir = new_scratch_folder(spark, "feed")
    df = (
        read_table(spark, data_dir, table)
        .select("*", partition_by)
        .toDF(*table.columns, "delivery")
    )
    df.write.partitionBy("delivery").parquet(replay_dir)
    file_count, _ = FileSystemClient(spark, replay_dir).usage(replay_dir)
    # Exclude the _SUCCESS marker from the file count.
    return read_table_stream(
        spark, replay_dir, table, compute_files_per_batch(file_count - 1)
    )


def replay_runs(
    spark: SparkSession, data_dir: str, table: Table
) -> Iterator[DataFrame]:
    """Replay the table's runs in ascending order, yielding the same stream after each complete run is delivered."""
    store = create_scratch_store(spark, "feed")
    replay_dir = f"{store.location}/arrived"
    stream = read_table_stream(spark, replay_dir, table)
    run_parts = store.write_partitions(
        table, read_table(spark, data_dir, table), run=F.col("run_no")
    )
    for run_part in sorted(run_parts, key=lambda part: int(part.partition)):
        store.files.move_folder(
            run_part.folder, f"{replay_dir}/run-{run_part.partition}"
        )
        yield stream
