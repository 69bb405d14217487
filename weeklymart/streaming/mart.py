"""Streams that load the star schema. State lives in the stored tables, so they accept late data without a watermark.

A micro-batch contains complete runs, usually one. A backlog of several runs is merged in ascending order.
"""

from __future__ import annotations

from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weeklymart.feeds import FEEDS, Feed
from weeklymart.operators.joins import flag_matched, anti_join
from weeklymart.plans.increment import (
    merge_companies,
    merge_dates,
    merge_dimensions,
    merge_facts,
    write_new_facts,
)
from weeklymart.plans.staging import (
    StagedBatch,
    get_staged_batches_by_run,
    write_new_records,
)
from weeklymart.quality.screening import (
    null_price_key_reason,
    null_profile_key_reason,
    write_validated_rows,
    write_validated_prices,
)
from weeklymart.schemas import (
    BAR_COLUMNS,
    BAR_KEY,
    COMPANY_INFO,
    DIM_COMPANY,
    QUARANTINED_PROFILES,
    STOCK_INFO,
    WAITING_PRICES,
)
from weeklymart.session import run_concurrently
from weeklymart.sources.objects import list_objects
from weeklymart.sources.stage import is_stage_file
from weeklymart.sources.store import Part, TableStore
from weeklymart.sources.watch import FileArrivalSource
from weeklymart.streaming.runner import start_batches, start_watching

_READY_PRICES = STOCK_INFO.named("ready_prices")


def start_company_merge(
    profiles: DataFrame, mart: TableStore, progress: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that inserts profiles of new symbols into the company dimension and quarantines null symbols."""

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        if not mart.is_published(batch_name):
            validated_parts = write_validated_rows(
                mart,
                batch_df,
                COMPANY_INFO,
                QUARANTINED_PROFILES,
                null_profile_key_reason(),
            )
            mart.publish(validated_parts, batch=batch_name)
        for run in get_staged_batches_by_run(mart, batch_name):
            merge_companies(mart, run.profiles, run.name)
            run.consume()

    return start_batches(profiles, progress, process_batch, every)


def start_fact_merge(
    prices: DataFrame, mart: TableStore, progress: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that inserts new dates, then new facts. Null keys are quarantined; orphans await a redrive."""

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        if not mart.is_published(batch_name):
            mart.publish(
                write_validated_prices(
                    mart, batch_df, mart.read(DIM_COMPANY), null_price_key_reason()
                ),
                batch=batch_name,
            )
        for run in get_staged_batches_by_run(mart, batch_name):
            merge_dates(mart, run.prices, run.name)
            merge_facts(mart, run.prices, run.name)
            run.consume()

    return start_batches(prices, progress, process_batch, every)


def start_stage_to_mart(
    spark: SparkSession,
    stage_dir: str,
    mart: str,
    progress: str,
    every: str | None = None,
) -> StreamingQuery:
    """Load new files from both CSV stages into a mart. One stream reads both, so each cycle is one micro-batch.

    Unlike the plain load, it drops replayed records and defers prices across cycles until their company arrives.
    """
    store = TableStore(spark, mart)

    def list_files() -> DataFrame:
        return list_objects(
            spark, stage_dir, [feed.stage_prefix for feed in FEEDS]
        ).filter(is_stage_file("object_key"))

    def load_feed(files_df: DataFrame, feed: Feed) -> list[Part]:
        file_path = F.substr("object_key", F.lit(len(feed.stage_prefix) + 1))
        feed_files_df = files_df.filter(
            F.col("object_key").startswith(feed.stage_prefix)
        ).withColumn("file_path", file_path)
        return write_new_records(
            store, feed_files_df, feed, feed.stage_folder(stage_dir), require_keys=True
        )

    def process_batch(files_df: DataFrame, batch_name: str) -> None:
        if not store.is_published(batch_name):
            store.publish(
                chain(
                    *run_concurrently(
                        spark, *(partial(load_feed, files_df, feed) for feed in FEEDS)
                    )
                ),
                batch=batch_name,
            )
        for run in get_staged_batches_by_run(store, batch_name):
            _merge_deferring_orphans(store, run)

    source = FileArrivalSource(spark, list_files, progress)
    return start_watching(
        source,
        partial(start_batches, source.stream, progress, process_batch, every),
        every,
    )


def _merge_deferring_orphans(mart: TableStore, run: StagedBatch) -> None:
    merge_dimensions(mart, run)
    deferred_parts = mart.parts(WAITING_PRICES)
    deferred_df = mart.read(WAITING_PRICES, deferred_parts)
    # Deferred bars come from earlier runs, so like stored bars they take precedence over this run's for the same key.
    candidates_df = deferred_df.unionByName(anti_join(run.prices, deferred_df, BAR_KEY))
    deduplicated_df = (
        flag_matched(candidates_df, mart.read(DIM_COMPANY), ["symbol"], "has_company")
        .groupBy(*BAR_COLUMNS, "run_no", "has_company")
        .agg(F.min("loaded_at").alias("loaded_at"))
    )
    split_parts = mart.write_split(
        deduplicated_df,
        F.when(F.col("has_company"), _READY_PRICES.name).otherwise(WAITING_PRICES.name),
    )
    ready_parts = [part for part in split_parts if part.table == _READY_PRICES.name]
    fact_parts = write_new_facts(mart, mart.read(_READY_PRICES, ready_parts))
    mart.publish(
        [*fact_parts, *split_parts],
        [*deferred_parts, *run.parts, *ready_parts],
        f"{run.name}.facts",
    )
