"""Read archive tables, which store one file per row, and restore the files to the jobs' input folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weeklymart.feeds import FEEDS, Feed
from weeklymart.operators.frames import repartition_small_input, union_all
from weeklymart.sources.objects import write_objects
from weeklymart.sources.tables import read_table, read_tables


def read_archived_documents(
    spark: SparkSession, data_dir: str, feed: Feed
) -> DataFrame:
    """Read a feed's archived raw objects, partitioned for parsing on all cores."""
    return repartition_small_input(
        read_table(spark, data_dir, feed.document_archive), "object_key"
    )


def read_all_archived_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived raw objects of both feeds, adding a `kind` column that identifies the feed."""
    archives = read_tables(spark, data_dir, *(feed.document_archive for feed in FEEDS))
    return union_all(
        df.withColumn("kind", F.lit(feed.kind))
        for feed, df in zip(FEEDS, archives, strict=True)
    )


def read_archived_stage_files(
    spark: SparkSession, data_dir: str, feed: Feed
) -> DataFrame:
    """Read a feed's archived stage files, partitioned for parsing on all cores."""
    return repartition_small_input(
        read_table(spark, data_dir, feed.stage_archive), "file_path"
    )


def read_all_archived_stage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all archived stage files as `run_no`, `object_key` and `body`, with keys prefixed by feed and run."""
    archives = read_tables(spark, data_dir, *(feed.stage_archive for feed in FEEDS))
    return union_all(
        df.select("run_no", _build_stage_object_key(feed).alias("object_key"), "body")
        for feed, df in zip(FEEDS, archives, strict=True)
    )


def restore_files(archived_files: DataFrame, folder: str) -> int:
    """Write archived files in parallel to their `object_key` under `folder` and return the file count."""
    return write_objects(repartition_small_input(archived_files, "object_key"), folder)


def restore_stage_files(
    spark: SparkSession, data_dir: str, feed: Feed, folder: str
) -> int:
    """Write a feed's archived stage files to their original paths under `folder` and return the file count."""
    files = read_table(spark, data_dir, feed.stage_archive)
    return restore_files(files.withColumnRenamed("file_path", "object_key"), folder)


def _build_stage_object_key(feed: Feed) -> Column:
    relative_path = F.regexp_replace("file_path", f"^{feed.stage_prefix}", "")
    return F.format_string(f"{feed.stage_prefix}run_no=%d/%s", "run_no", relative_path)
