"""The CSV stage between the transform and the staging tables: files with headers, stored in nested folders."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weeklymart.feeds import Feed
from weeklymart.operators.records import join_record_lines
from weeklymart.sources.objects import list_objects, read_objects

WHOLE_FILE_BYTES = 32 * 1024 * 1024
# Writer artifacts: success markers, uncommitted task output, checksums, in-progress copies and draft files.
_LEFTOVER = r"(^|/)(_SUCCESS$|_temporary/|\.spark-staging-|\.[^/]+\.crc$|[^/]+\._COPYING_$|\.[0-9a-f]{32}\.draft$)"


def run_folder_name(run_no: int) -> str:
    """Return the partition folder name for a run."""
    return f"run_no={run_no}"


def extract_run_no(path: str) -> Column:
    """Extract the run number from a path's `run_no=N` folder, or null if there is none."""
    return F.get(
        F.regexp_extract_all(path, F.lit(r"^(?:.*/)?run_no=(-?\d+)/"), 1), 0
    ).try_cast("int")


def write_stage_files(
    df: DataFrame, feed: Feed, folder: str, by_run: bool = False
) -> None:
    """Write a feed's records to a new folder as CSV with headers, partitioned by `run_no` if `by_run` is set.

    Quotes are doubled and whitespace is preserved, so text round-trips. Dates keep any non-midnight time component,
    which causes the load to reject them. Files are kept small enough to be read whole.
    """
    partition_cols = ["run_no"] if by_run else []
    timestamp_cols = [
        column
        for column, sql_type in df.select(*feed.record_types).dtypes
        if sql_type == "timestamp_ntz"
    ]
    formatted_df = df.withColumns(
        {
            name: F.regexp_replace(F.col(name).cast("string"), " 00:00:00$", "")
            for name in timestamp_cols
        }
    )
    output_df = formatted_df.select(*feed.record_types, *partition_cols).toDF(
        *feed.header, *partition_cols
    )
    output_df.write.option("maxRecordsPerFile", feed.records_per_file).partitionBy(
        partition_cols
    ).csv(
        folder,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        lineSep="\n",
    )


def is_stage_file(path: str) -> Column:
    """Return whether a path is not a writer artifact. Any other file name is accepted."""
    return ~F.col(path).rlike(_LEFTOVER)


def list_stage_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the stage files under a folder as `file_path`, `size` and `modified`."""
    return (
        list_objects(spark, folder)
        .withColumnRenamed("object_key", "file_path")
        .filter(is_stage_file("file_path"))
    )


def read_stage_files(
    listing: DataFrame, feed: Feed, folder: str
) -> Iterator[DataFrame]:
    """Yield `file_path` and `body` of the non-empty files in groups. Large files produce one row per record."""
    objects = listing.filter(F.col("size") > 0).withColumnRenamed(
        "file_path", "object_key"
    )
    join_lines = join_record_lines if feed.multi_line_records else None
    for group in read_objects(objects, folder, WHOLE_FILE_BYTES, join_lines):
        yield group.toDF("file_path", "body")
