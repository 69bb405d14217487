"""Scratch storage in the cluster's shared checkpoint folder, where intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from weeklymart.sources.files import FileSystemClient

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch folder path that every executor can access."""
    return f"{_get_scratch_root(spark)}/{purpose}-{uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write the rows to Parquet and read them back to truncate lineage, freeze values and provide size statistics."""
    return _write_and_read_back(rows, new_scratch_folder(rows.sparkSession, purpose))


@contextmanager
def interim_table(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files when the context exits."""
    spark = rows.sparkSession
    with FileSystemClient(spark, _get_scratch_root(spark)).temporary_folder(
        purpose
    ) as folder:
        yield _write_and_read_back(rows, f"{folder}/rows")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="weeklymart-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/weeklymart"


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
