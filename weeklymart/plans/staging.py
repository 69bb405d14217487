"""Bulk-load CSV stage files into the staging tables and consume staged rows in batches."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weeklymart.feeds import FEEDS, Feed
from weeklymart.functions.dates import to_utc_ntz
from weeklymart.operators.frames import with_shuffle_hint
from weeklymart.operators.joins import prefilter_by_batch_keys
from weeklymart.operators.records import parse_stage_files
from weeklymart.schemas import COMPANY_INFO, STAGING_TABLES, STOCK_INFO, Table
from weeklymart.session import run_concurrently
from weeklymart.sources.stage import list_stage_files, read_stage_files, extract_run_no
from weeklymart.sources.store import Part, TableStore

_LOAD_METADATA_TYPES = {"run_no": "int", "loaded_at": "timestamp_ntz"}


def get_loaded_records_table(feed: Feed) -> Table:
    """Return a feed's staging table definition, projected to the source file path and record columns."""
    return Table(feed.staging.name, {"file_path": "string", **feed.record_types})


def get_loaded_files_table(feed: Feed) -> Table:
    """Return the table of loaded stage files. It persists after staged rows are consumed to prevent reloads."""
    return Table(
        f"loaded_{feed.kind}_files",
        {"file_path": "string", "size": "bigint", **_LOAD_METADATA_TYPES},
    )


def get_rejected_records_table(feed: Feed) -> Table:
    """Return a feed's quarantine table, which holds each rejected record's source file, raw text and reason."""
    types = {
        "file_path": "string",
        **_LOAD_METADATA_TYPES,
        "record": "string",
        "reason": "string",
    }
    return Table(f"rejected_{feed.kind}_records", types)


def copy_stage(
    spark: SparkSession, stage: str, staging: str, default_run: int = 1
) -> None:
    """Load new files from both feeds' stage folders into the staging tables."""
    loads = (
        partial(
            copy_folder, spark, feed, feed.stage_folder(stage), staging, default_run
        )
        for feed in FEEDS
    )
    run_concurrently(spark, *loads)


def copy_folder(
    spark: SparkSession, feed: Feed, folder: str, staging: str, default_run: int = 1
) -> None:
    """Append records from all files under `folder` that have not been loaded yet."""
    store = TableStore(spark, staging)
    new_files = list_stage_files(spark, folder).join(
        with_shuffle_hint(store.read(get_loaded_files_table(feed))), "file_path", "anti"
    )
    if parts := _write_records(store, new_files, feed, folder, default_run):
        store.publish(parts)


def write_new_records(
    store: TableStore,
    incoming_files: DataFrame,
    feed: Feed,
    folder: str,
    require_keys: bool = False,
) -> list[Part]:
    """Write new records from a batch of incoming stage files to staging, without publishing them.

    Previously loaded files are skipped without being opened, so a stream can follow a bulk load of the same folder.
    """
    loaded_files = prefilter_by_batch_keys(
        store.read(get_loaded_files_table(feed)).select("file_path"),
        incoming_files,
        "file_path",
    )
    return _write_records(
        store,
        incoming_files.join(loaded_files, "file_path", "anti"),
        feed,
        folder,
        require_keys=require_keys,
    )


def _write_records(
    store: TableStore,
    listing: DataFrame,
    feed: Feed,
    folder: str,
    default_run: int = 1,
    require_keys: bool = False,
) -> list[Part]:
    """Persist the file listing, then write the files' accepted and rejected records in a single pass.

    A file's run number comes from its `run_no=N` folder, falling back to `default_run`.
    """
    run_no = F.coalesce(extract_run_no("file_path"), F.lit(default_run))
    load_metadata = {"run_no": run_no, "loaded_at": to_utc_ntz(F.current_timestamp())}
    loaded_files_table = get_loaded_files_table(feed)
    # Persist the listing first so that a retried task cannot pick up files that arrived later.
    parts = store.write_partitions(
        loaded_files_table,
        listing.withColumns(load_metadata).hint("rebalance"),
        run=F.col("run_no"),
    )
    if not parts:
        return []

    is_rejected = F.isnotnull("reason")
    table_name = F.when(is_rejected, get_rejected_records_table(feed).name).otherwise(
        feed.staging.name
    )
    for files in read_stage_files(store.read(loaded_files_table, parts), feed, folder):
        records = parse_stage_files(
            files.withColumns(load_metadata), feed, require_keys
        )
        records = records.withColumn("record", F.when(is_rejected, F.col("record")))
        parts += store.write_split(records, table_name, run=F.col("run_no"))
    return parts


@dataclass(frozen=True)
class StagedBatch:
    """An immutable snapshot of staged rows. Rows that arrive during its merge stay in staging for a later batch."""

    store: TableStore
    parts: tuple[Part, ...]

    @property
    def name(self) -> str:
        """A deterministic batch name, derived from the stored parts so that it is stable across restarts."""
        return (
            "load-"
            + sha256(
                " ".join(sorted(part.token for part in self.parts)).encode()
            ).hexdigest()[:24]
        )

    @cached_property
    def prices(self) -> DataFrame:
        return self.store.read(STOCK_INFO, self.parts)

    @cached_property
    def profiles(self) -> DataFrame:
        return self.store.read(COMPANY_INFO, self.parts)

    def consume(self) -> None:
        """Atomically remove only this batch's rows from both staging tables."""
        self.store.publish(retired=self.parts, batch=f"{self.name}.consumed")


def get_staged_batch(store: TableStore) -> StagedBatch:
    """Return all currently staged rows as a single batch."""
    return StagedBatch(store, tuple(store.parts(*STAGING_TABLES)))


def get_staged_batches_by_run(
    store: TableStore, batch: str | None = None
) -> list[StagedBatch]:
    """Return one batch per staged `run_no` in ascending order, optionally limited to rows staged by `batch`.

    Unpartitioned parts can span several runs, so they are first partitioned by run to read each row only once.
    """
    unpartitioned_parts = [
        part
        for part in store.parts(*STAGING_TABLES, batch=batch)
        if part.partition is None
    ]
    if unpartitioned_parts:
        write_by_run = partial(store.write_partitions, run=F.col("run_no"))
        writes = (
            partial(write_by_run, table, store.read(table, unpartitioned_parts))
            for table in STAGING_TABLES
        )
        partitioned_parts = [
            part for parts in run_concurrently(store.spark, *writes) for part in parts
        ]
        store.publish(
            partitioned_parts, unpartitioned_parts, batch and f"{batch}.filed"
        )
    parts = store.parts(*STAGING_TABLES, batch=batch)
    runs = sorted({part.partition for part in parts}, key=int)
    return [
        StagedBatch(store, tuple(part for part in parts if part.partition == run))
        for run in runs
    ]
