"""Streaming ingestion into staging: the arrival gate, raw document conversion, CSV loading and deduplication."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weeklymart.feeds import COMPANIES, FEEDS, ARRIVAL_TIMEOUT, PRICES, Feed
from weeklymart.functions.conditions import any_null, first_matching_label
from weeklymart.functions.dates import to_utc_ntz
from weeklymart.operators.documents import (
    flatten_documents,
    is_document,
    kind_of_document,
)
from weeklymart.operators.joins import prefilter_by_batch_keys
from weeklymart.plans.staging import write_new_records
from weeklymart.plans.transform import write_converted
from weeklymart.schemas import BAR_COLUMNS, BAR_KEY, BAR_TYPES, Table
from weeklymart.sources.objects import list_objects, read_objects
from weeklymart.sources.stage import list_stage_files, extract_run_no
from weeklymart.sources.store import TableStore
from weeklymart.sources.watch import FileArrivalSource
from weeklymart.sources.years import find_parts_for_years, write_by_year
from weeklymart.streaming.runner import start_batches, start_watching

ARRIVAL_GATES = Table(
    "arrival_gates",
    {
        "run_no": "int",
        "price_objects": "bigint",
        "company_objects": "bigint",
        "first_price_at": "timestamp_ntz",
        "first_company_at": "timestamp_ntz",
        "opened_at": "timestamp_ntz",
        "status": "string",
    },
)
DISTINCT_PRICES = Table("distinct_prices", BAR_TYPES)


def start_folder_gate(
    raw_dir: str, store: TableStore, progress: str, every: str | None = None
) -> StreamingQuery:
    """Run `start_arrival_gate` on the documents that land in a raw folder, including empty ones."""
    source = _create_document_source(store.spark, raw_dir, FEEDS, progress)
    objects = _with_run_no(source.stream).withColumn(
        "landed_at", to_utc_ntz(F.timestamp_micros("modified"))
    )
    return start_watching(
        source,
        partial(start_arrival_gate, objects, objects, store, progress, every),
        every,
    )


def start_arrival_gate(
    price_objects: DataFrame,
    company_objects: DataFrame,
    store: TableStore,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain one row per run showing whether both price and company documents have arrived, and if so, on time."""
    prices = price_objects.filter(is_document(PRICES)).select(
        "run_no", F.col("landed_at").alias("price_at")
    )
    companies = company_objects.filter(is_document(COMPANIES)).select(
        "run_no", F.col("landed_at").alias("company_at")
    )
    arrival_cols = ("first_price_at", "first_company_at")
    is_waiting = any_null(*arrival_cols)
    opened_at = F.greatest(*arrival_cols)
    status = first_matching_label(
        {
            "waiting": is_waiting,
            "open": opened_at <= F.least(*arrival_cols) + ARRIVAL_TIMEOUT,
        },
        otherwise="late",
    )
    gates = (
        prices.unionByName(companies, allowMissingColumns=True)
        .groupBy("run_no")
        .agg(
            F.count("price_at").alias("price_objects"),
            F.count("company_at").alias("company_objects"),
            F.min("price_at").alias("first_price_at"),
            F.min("company_at").alias("first_company_at"),
        )
        .withColumns({"opened_at": F.when(~is_waiting, opened_at), "status": status})
    )

    def write_batch(batch_df: DataFrame, batch: str) -> None:
        store.publish(
            [store.write(ARRIVAL_GATES, batch_df)], store.parts(ARRIVAL_GATES), batch
        )

    return start_batches(gates, progress, write_batch, every, "complete")


def start_document_conversion(
    objects: DataFrame,
    feed: Feed,
    store: TableStore,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Convert raw objects as they arrive, writing each batch's records and quarantined rows to their own folders."""

    def write_batch(batch_df: DataFrame, batch: str) -> None:
        if not store.is_published(batch):
            store.publish(write_converted(store, batch_df, feed), batch=batch)

    return start_batches(flatten_documents(objects, feed), progress, write_batch, every)


def start_folder_conversion(
    raw_dir: str, feed: Feed, store: TableStore, progress: str, every: str | None = None
) -> StreamingQuery:
    """Like `start_document_conversion`, for documents that land in a raw folder. Empty documents are quarantined."""
    source = _create_document_source(store.spark, raw_dir, [feed], progress)

    def write_batch(listing: DataFrame, batch: str) -> None:
        if not store.is_published(batch):
            groups = (
                flatten_documents(_with_run_no(objects), feed)
                for objects in read_objects(listing, raw_dir)
            )
            store.publish(
                [part for df in groups for part in write_converted(store, df, feed)],
                batch=batch,
            )

    return start_watching(
        source,
        partial(start_batches, source.stream, progress, write_batch, every),
        every,
    )


def start_ingest(
    feed: Feed,
    folder: str,
    staging: TableStore,
    progress: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append records from new files under a stage folder to staging, and quarantine rejected records."""
    source = FileArrivalSource(
        staging.spark,
        partial(list_stage_files, staging.spark, folder),
        progress,
        files_per_batch,
    )
    files = source.stream.withColumnRenamed("object_key", "file_path")

    def write_batch(listing: DataFrame, batch: str) -> None:
        if not staging.is_published(batch):
            staging.publish(
                write_new_records(staging, listing, feed, folder), batch=batch
            )

    return start_watching(
        source, partial(start_batches, files, progress, write_batch, every), every
    )


def start_distinct_prices(
    prices: DataFrame, store: TableStore, progress: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate price bars across batches, regardless of how late a duplicate arrives.

    Batches are deduplicated against the target table, since streaming state without a watermark would be a second copy
    of it. Each batch is compared only with the stored bars for its own symbols and dates.
    """

    def write_batch(bars: DataFrame, batch: str) -> None:
        if store.is_published(batch):
            return
        existing_bars = store.read(
            DISTINCT_PRICES, find_parts_for_years(store, DISTINCT_PRICES, bars)
        )
        for key in BAR_KEY:
            existing_bars = prefilter_by_batch_keys(existing_bars, bars, key)
        store.publish(
            write_by_year(
                store, DISTINCT_PRICES, bars.distinct().subtract(existing_bars)
            ),
            batch=batch,
        )

    return start_batches(prices.select(*BAR_COLUMNS), progress, write_batch, every)


def _create_document_source(
    spark: SparkSession, raw_dir: str, feeds: Sequence[Feed], progress: str
) -> FileArrivalSource:
    prefixes = [feed.raw_prefix for feed in feeds]
    return FileArrivalSource(
        spark,
        lambda: list_objects(spark, raw_dir, prefixes).filter(
            kind_of_document().isNotNull()
        ),
        progress,
    )


def _with_run_no(objects: DataFrame) -> DataFrame:
    """Add a `run_no` column parsed from each object's `run_no=N` folder, defaulting to 1."""
    return objects.withColumn(
        "run_no", F.coalesce(extract_run_no("object_key"), F.lit(1))
    )
