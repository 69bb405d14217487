"""List, read and write files as (`object_key`, `body`) rows, where the key is the path relative to a root folder.

Deliveries consist of very many small files. Spark's file source indexes all of them on the driver, skips empty files
and names starting with `_` or `.`, and cannot control output file names. Files are therefore listed and written on the
executors, which makes the listing a DataFrame that a job can anti-join against already processed files. Executors read
the remaining small files directly from that listing. Only larger files go to Spark's readers, in bounded groups.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate, chain, islice, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from weeklymart.operators.frames import split_bytes, union_all
from weeklymart.schemas import Table
from weeklymart.session import default_settings, get_task_count
from weeklymart.sources.bucket import FOLDER_SENTINEL, Bucket, Entries, Entry
from weeklymart.sources.files import FileSystemClient
from weeklymart.sources.scratch import materialize
from weeklymart.sources.tables import create_scratch_store

# Pickle this module by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILES_PER_GROUP = 100_000
FOLDERS_PER_BATCH = 64
BYTES_PER_BATCH = 4 * 1024 * 1024
# Spark's readers send the driver about 0.5 KB of metadata per file, which is only worthwhile above this file size.
SMALL_FILE_BYTES = 1024 * 1024
_ENTRIES = "object_key string, size bigint, modified bigint"
_ENTRY_SCHEMA = pa.schema(
    {"object_key": pa.string(), "size": pa.int64(), "modified": pa.int64()}
)
_LISTING = Table("listing", {"object_key": "string", "size": "bigint"})
# File names that Spark treats as hidden, and paths that Hadoop parses as globs or URIs.
_CLOSED_TO_SPARK = r"(?:^|/)[_.][^/]*\z|\._COPYING_\z|[:*?\[\]{}\\]"

Batches = Iterator[pa.RecordBatch]
# Assembles lines (`object_key`, `place`, `value`) into records (`object_key`, `value`).
LineJoiner = Callable[[DataFrame], DataFrame]


def write_objects(objects: DataFrame, root: str) -> int:
    """Write each row's `body` to the file `object_key` under `root`, and return the number of files written.

    Each file is written atomically, and task retries are idempotent.
    """
    write_partition = partial(
        _write_files, FileSystemClient(objects.sparkSession, root).root
    )
    task_counts = objects.select("object_key", "body").mapInArrow(
        write_partition, "files bigint"
    )
    return sum(row.files for row in task_counts.collect())


def list_objects(
    spark: SparkSession, root: str, prefixes: Sequence[str] = ("",)
) -> DataFrame:
    """Recursively list the files under the prefixes as `object_key`, `size` and `modified` (epoch microseconds).

    Folders are repartitioned across tasks at the first two levels where the tree branches, so even a single large
    delivery among several is listed in parallel. A file system that is only accessible through the session's Hadoop
    configuration is listed on the driver instead, and materialized one group at a time.
    """
    files = FileSystemClient(spark, root)
    if not Bucket.reaches(files.root):
        groups = _chunk_items(chain.from_iterable(map(files.walk, prefixes)))
        dfs = (
            spark.createDataFrame(pa.table(_to_record_batch(group)))
            for group in chain([next(groups, [])], groups)
        )
        return union_all(materialize(df, "listing") for df in dfs)

    expand = partial(_expand_folders, files.root)
    num_tasks = get_task_count(spark)
    prefix_ids = spark.range(len(prefixes), numPartitions=len(prefixes))
    entries = prefix_ids.select(
        F.lit(list(prefixes))[F.col("id")], F.lit(FOLDER_SENTINEL), F.lit(0)
    ).toDF(*_ENTRY_SCHEMA.names)
    for _ in range(2):
        entries = entries.mapInArrow(
            partial(expand, Bucket.branches), _ENTRIES
        ).repartition(num_tasks, "object_key")
    return entries.mapInArrow(partial(expand, Bucket.files), _ENTRIES)


def read_objects(
    listing: DataFrame,
    root: str,
    whole_bytes: int | None = None,
    join_lines: LineJoiner | None = None,
) -> Iterator[DataFrame]:
    """Yield one (`object_key`, `body`) DataFrame per group of listed files. At least one is always yielded.

    Small files' paths are not collected to the driver if the executors can access the root. Process each group before
    requesting the next, so the driver holds the remaining paths for only one group. The listing is evaluated more than
    once, so materialize it first if the folder may change. Invalid UTF-8 bytes become replacement characters.

    A file larger than `whole_bytes` is split across tasks. It yields one row per line after the header, each prefixed
    with an empty line in place of the header. For multi-line records, `join_lines` assembles one row per record.
    """
    spark = listing.sparkSession
    read_large = partial(_read_records, join_lines) if join_lines else _read_lines
    files = FileSystemClient(spark, root)
    size = F.col("size")
    is_unsupported = (size == 0) | F.col("object_key").rlike(_CLOSED_TO_SPARK)
    is_large = size > whole_bytes if whole_bytes else F.lit(False)
    is_direct_read = F.lit(Bucket.reaches(files.root)) & (
        is_unsupported | (size <= SMALL_FILE_BYTES) & ~is_large
    )
    other_files = F.collect_list(
        F.when(~is_direct_read, F.struct("object_key", size, is_unsupported, is_large))
    )
    groups = _split_listing(listing.select(*_LISTING.columns))
    # Group and task counts both grow with the data, and each task adds driver overhead, so divide tasks among groups.
    min_tasks = max(
        spark.sparkContext.defaultParallelism, get_task_count(spark) // len(groups)
    )
    for group in groups:
        direct_read_bytes, collected_files = group.agg(
            F.sum(F.when(is_direct_read, size)), other_files
        ).first()
        sizes_by_reader = {
            _read_small_files: {},
            _read_whole_files: {},
            read_large: {},
            _read_on_driver: {},
        }
        for key, file_size, unsupported, large in collected_files:
            read_whole = (
                _read_small_files
                if file_size <= SMALL_FILE_BYTES
                else _read_whole_files
            )
            sizes_by_reader[
                _read_on_driver if unsupported else read_large if large else read_whole
            ][key] = file_size
        body_dfs = [
            read(spark, files, sizes)
            for read, sizes in sizes_by_reader.items()
            if sizes
        ]
        if direct_read_bytes is not None:
            body_dfs.append(
                _read_on_executors(
                    group.filter(is_direct_read), files, direct_read_bytes, min_tasks
                )
            )
        yield union_all(
            body_dfs or [spark.range(0).selectExpr("'' AS object_key", "'' AS body")]
        )


def _split_listing(listing: DataFrame) -> list[DataFrame]:
    """Split a listing into groups of at most `FILES_PER_GROUP` rows, each in its own partition folder.

    Rows are numbered using hash buckets, so the driver collects only one count per group. Range partitioning would
    send it a sample of the keys.
    """
    num_buckets = ceil(listing.count() / FILES_PER_GROUP)
    if num_buckets <= 1:
        return [listing]
    bucketed_df = listing.withColumn(
        "bucket", F.pmod(F.xxhash64("object_key"), F.lit(num_buckets))
    )
    counts = dict(bucketed_df.groupBy("bucket").count().collect())
    offsets = F.lit(
        list(
            accumulate(
                (counts.get(bucket, 0) for bucket in range(num_buckets)), initial=0
            )
        )
    )
    row_index = (
        offsets[F.col("bucket")]
        + F.row_number().over(Window.partitionBy("bucket").orderBy(*_LISTING.columns))
        - 1
    )
    store = create_scratch_store(listing.sparkSession, "listing")
    parts = store.write_partitions(
        _LISTING, bucketed_df, group=F.floor(row_index / FILES_PER_GROUP)
    )
    return [
        store.read(_LISTING, [part])
        for part in sorted(parts, key=lambda part: int(part.partition))
    ]


def _chunk_items(items: Iterable) -> Iterator[list]:
    items = iter(items)
    while chunk := list(islice(items, FILES_PER_GROUP)):
        yield chunk


def _scan(
    spark: SparkSession,
    reader: DataFrameReader,
    files: FileSystemClient,
    keys: Iterable[str],
) -> DataFrame:
    """Load exactly the given files with `reader`, adding `object_key` and `file_block_start` columns."""
    with default_settings(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                get_task_count(spark)
            )
        },
    ):
        df = reader.option("recursiveFileLookup", True).load(
            [f"{files.root}/{key}" for key in keys]
        )
    scheme_and_host = r"^[^/]*(//[^/]*)?"
    encoded_path = F.regexp_replace("_metadata.file_path", scheme_and_host, "")
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    key = F.substr(
        path, F.lit(len(re.sub(scheme_and_host, "", files.root).rstrip("/")) + 2)
    )
    return df.select("*", key.alias("object_key"), "_metadata.file_block_start")


def _read_whole_files(
    spark: SparkSession, files: FileSystemClient, sizes: dict[str, int]
) -> DataFrame:
    """Read each file as one row. Spark limits each task to one split's worth of bytes, or a single file."""
    return _decode_contents(_scan(spark, spark.read.format("binaryFile"), files, sizes))


def _read_small_files(
    spark: SparkSession, files: FileSystemClient, sizes: dict[str, int]
) -> DataFrame:
    """Like `_read_whole_files`, but coalesced: Spark would start a task per few dozen files, however small they are."""
    # Coalesce merges partitions by count, not size, and the largest files are adjacent, so assume the maximum size.
    num_tasks = max(
        get_task_count(spark),
        len(sizes) * max(sizes.values()) // split_bytes(spark) + 1,
    )
    return _read_whole_files(spark, files, sizes).coalesce(num_tasks)


def _decode_contents(contents: DataFrame) -> DataFrame:
    return contents.select(
        "object_key", F.make_valid_utf8(F.col("content").cast("string")).alias("body")
    )


def _read_lines(
    spark: SparkSession, files: FileSystemClient, sizes: dict[str, int]
) -> DataFrame:
    lines = _scan(
        spark, spark.read.format("text").option("lineSep", "\n"), files, sizes
    )
    # Spark does not number lines, so find each file's header and remove one occurrence from the lines that match it.
    in_first_split = F.col("file_block_start") == 0
    numbered = lines.filter(in_first_split).withColumn(
        "place", F.monotonically_increasing_id()
    )
    headers = materialize(
        numbered.groupBy("object_key").agg(F.min_by("value", "place").alias("first")),
        "first-lines",
    )
    # Safe to broadcast: there is only one row per file in the group.
    joined = lines.join(
        F.broadcast(headers.select("object_key", F.md5("first").alias("first"))),
        "object_key",
    )
    matches_header = in_first_split & (F.md5("value") == F.col("first"))
    data_lines, header_matches = (
        joined.filter(cond).select("object_key", "value")
        for cond in (~matches_header, matches_header)
    )
    return _records_to_bodies(data_lines.union(header_matches.exceptAll(headers)))


def _read_records(
    join_lines: LineJoiner,
    spark: SparkSession,
    files: FileSystemClient,
    sizes: dict[str, int],
) -> DataFrame:
    lines = _scan(
        spark, spark.read.format("text").option("lineSep", "\n"), files, sizes
    )
    position = F.struct(
        "file_block_start", F.monotonically_increasing_id().alias("line")
    ).alias("place")
    indexed_lines = lines.select(
        "object_key", position, F.make_valid_utf8("value").alias("value")
    )
    return _records_to_bodies(join_lines(materialize(indexed_lines, "lines")))


def _records_to_bodies(records: DataFrame) -> DataFrame:
    return records.select(
        "object_key",
        F.concat(F.lit("\n"), F.make_valid_utf8("value"), F.lit("\n")).alias("body"),
    )


def _read_on_driver(
    spark: SparkSession, files: FileSystemClient, sizes: dict[str, int]
) -> DataFrame:
    """Read files that Spark's readers skip and that executors cannot access directly."""
    bodies = [files.read_text(f"{files.root}/{key}") for key in sizes]
    return spark.createDataFrame(pa.table({"object_key": list(sizes), "body": bodies}))


def _read_on_executors(
    listing: DataFrame, files: FileSystemClient, total_bytes: int, min_tasks: int
) -> DataFrame:
    num_tasks = max(min_tasks, total_bytes // split_bytes(listing.sparkSession) + 1)
    deduped_df = listing.repartition(num_tasks, "object_key").dropDuplicates(
        ["object_key"]
    )
    return _decode_contents(
        deduped_df.mapInArrow(
            partial(_read_files, files.root), "object_key string, content binary"
        )
    )


def _read_files(root: str, batches: Batches) -> Batches:
    """Yield the contents of the listed files in batches of at most `BYTES_PER_BATCH` plus one file."""
    bucket = Bucket(root)
    for batch in batches:
        _, offsets = np.unique(
            batch["size"].to_numpy().cumsum() // BYTES_PER_BATCH, return_index=True
        )
        for start, end in pairwise([*offsets.tolist(), len(batch)]):
            keys = batch["object_key"][start:end]
            yield pa.record_batch(
                {
                    "object_key": keys,
                    "content": bucket.each(bucket.read, keys.to_pylist()),
                }
            )


def _write_files(root: str, batches: Batches) -> Batches:
    bucket, file_count = Bucket(root), 0
    for batch in batches:
        bodies = batch["body"].cast(pa.binary()).to_pylist()
        file_count += len(
            bucket.each(bucket.write, batch["object_key"].to_pylist(), bodies)
        )
    yield pa.record_batch({"files": [file_count]})


def _expand_folders(
    root: str, contents: Callable[[Bucket, str], Entries], batches: Batches
) -> Batches:
    """Pass file entries through and replace each folder entry with the entries returned by `contents`."""
    bucket = Bucket(root)
    for batch in batches:
        is_folder = batch["size"].to_numpy() == FOLDER_SENTINEL
        yield batch.filter(~is_folder).cast(_ENTRY_SCHEMA)
        folders = batch["object_key"].filter(is_folder).to_pylist()
        for start in range(0, len(folders), FOLDERS_PER_BATCH):
            yield _to_record_batch(
                chain(
                    *bucket.each(
                        partial(contents, bucket),
                        folders[start : start + FOLDERS_PER_BATCH],
                    )
                )
            )


def _to_record_batch(entries: Iterable[Entry]) -> pa.RecordBatch:
    return pa.record_batch(list(zip(*entries)) or [[], [], []], _ENTRY_SCHEMA)
