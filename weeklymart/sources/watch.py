"""Streaming sources that watch folders for new files."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from weeklymart.schemas import Table
from weeklymart.sources.files import FileSystemClient
from weeklymart.sources.objects import FILES_PER_GROUP

# By default, the file stream source ignores files more than a week older than the newest one.
UNLIMITED_FILE_AGE = "36500d"

_MANIFEST = Table(
    "manifest", {"object_key": "string", "size": "bigint", "modified": "bigint"}
)


def read_table_stream(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's rows from the Parquet files that arrive in a folder or any of its subfolders."""
    files = FileSystemClient(spark, folder)
    files.make_folder(files.root)
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(files.root, "parquet", table.ddl)


class FileArrivalSource:
    """A source whose `stream` emits `object_key`, `size` and `modified` once for each file found by `list_files`.

    Spark's file stream source keeps every path on the driver indefinitely and skips empty or hidden files. Instead,
    `announce` writes new entries of a distributed listing as manifests in the checkpoint folder, which Spark streams.
    """

    def __init__(
        self,
        spark: SparkSession,
        list_files: Callable[[], DataFrame],
        checkpoint_dir: str,
        files_per_batch: int | None = None,
    ) -> None:
        self.spark = spark
        self._list_files = list_files
        self._files_per_batch = files_per_batch
        self._files = FileSystemClient(spark, f"{checkpoint_dir}/arrivals")
        self._announced = f"{self._files.root}/announced"
        self.stream = read_table_stream(
            spark, self._announced, _MANIFEST, files_per_batch and 1
        )

    def announce(self) -> None:
        """Write manifests for newly discovered files so that the stream picks them up."""
        known_files = self.spark.read.schema(_MANIFEST.ddl).parquet(
            self._announced, recursiveFileLookup=True
        )
        new_files = (
            self._list_files()
            .toDF(*_MANIFEST.columns)
            .join(known_files, "object_key", "anti")
            .hint("rebalance")
        )
        # A partitioned write produces no data files when there are no rows.
        writer = new_files.selectExpr("*", "true AS new").write.partitionBy("new")
        with self._files.temporary_folder("draft") as temp_dir:
            writer.option(
                "maxRecordsPerFile", self._files_per_batch or FILES_PER_GROUP
            ).parquet(f"{temp_dir}/rows")
            if self._files.exists(manifest_dir := f"{temp_dir}/rows/new=true"):
                self._files.move_folder(
                    manifest_dir, f"{self._announced}/{uuid4().hex}"
                )
