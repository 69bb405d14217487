"""Entry points that run each streaming job from a Spark session and a data directory.

Each replays the directory's tables or archived files through its job over several micro-batches, using the shared
scratch directory, and returns the job's final stored output. The data directory is never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weeklymart.feeds import COMPANIES, PRICES, Feed
from weeklymart.functions.dates import month_start
from weeklymart.plans.staging import get_loaded_records_table
from weeklymart.plans.transform import get_converted_records_table
from weeklymart.plans.views import enrich_facts
from weeklymart.schemas import (
    AUDITED_DIM_COMPANY,
    AUDITED_FACT,
    COMPANY_DOCUMENTS,
    COMPANY_INFO,
    DAILY_QUOTES,
    DIM_COMPANY,
    FACT,
    MART_TABLES,
    MEASURES,
    PRICE_DOCUMENTS,
    STOCK_INFO,
)
from weeklymart.sources.archive import (
    read_all_archived_stage_files,
    restore_files,
    restore_stage_files,
)
from weeklymart.sources.scratch import new_scratch_folder
from weeklymart.sources.tables import create_scratch_store, shallow_clone_tables
from weeklymart.streaming import ingest, mart, quotes
from weeklymart.streaming.replay import (
    compute_files_per_batch,
    replay_runs,
    replay_table,
    use_cluster_parallelism,
)


def stream_arrival_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's gate after all raw objects have landed: open, late, or waiting for one document type."""
    store = create_scratch_store(spark, "gate")
    document_streams = (
        replay_table(spark, data_dir, table)
        for table in (PRICE_DOCUMENTS, COMPANY_DOCUMENTS)
    )
    with use_cluster_parallelism(spark):
        ingest.start_arrival_gate(
            *document_streams, store, _new_checkpoint_folder(spark)
        ).awaitTermination()
    return store.read(ingest.ARRIVAL_GATES)


def stream_transform_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert all raw price documents as they arrive and return the typed bars."""
    store = create_scratch_store(spark, "converted")
    document_stream = replay_table(spark, data_dir, PRICE_DOCUMENTS)
    ingest.start_document_conversion(
        document_stream, PRICES, store, _new_checkpoint_folder(spark)
    ).awaitTermination()
    return store.read(get_converted_records_table(PRICES))


def stream_price_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each price CSV file as it arrives and return the staging table."""
    return _ingest_archived_stage(spark, data_dir, PRICES)


def stream_company_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each company CSV file as it arrives and return the staging table."""
    return _ingest_archived_stage(spark, data_dir, COMPANIES)


def stream_distinct_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price stream's distinct bars, dropping duplicates from re-sent history and replayed files."""
    store = create_scratch_store(spark, "distinct")
    price_stream = replay_table(spark, data_dir, STOCK_INFO)
    ingest.start_distinct_prices(
        price_stream, store, _new_checkpoint_folder(spark)
    ).awaitTermination()
    return store.read(ingest.DISTINCT_PRICES)


def stream_merge_dim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staged profiles run by run and return the company dimension; new rows record the run that added them."""
    store = shallow_clone_tables(spark, data_dir, DIM_COMPANY)
    checkpoint_dir = _new_checkpoint_folder(spark)
    for profile_stream in replay_runs(spark, data_dir, COMPANY_INFO):
        mart.start_company_merge(
            profile_stream, store, checkpoint_dir
        ).awaitTermination()
    return store.read(AUDITED_DIM_COMPANY)


def stream_merge_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staged prices run by run and return the inserted facts with their run numbers."""
    store = shallow_clone_tables(spark, data_dir, *MART_TABLES)
    checkpoint_dir = _new_checkpoint_folder(spark)
    existing_parts = store.parts(FACT)
    for price_stream in replay_runs(spark, data_dir, STOCK_INFO):
        mart.start_fact_merge(price_stream, store, checkpoint_dir).awaitTermination()
    inserted_df = store.read(
        AUDITED_FACT, [part for part in store.parts(FACT) if part not in existing_parts]
    )
    return enrich_facts(store, inserted_df, ["symbol"])


def stream_stage_to_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a mart from both CSV stages, one cycle per run, and return its facts with their source and load runs."""
    stage_dir = new_scratch_folder(spark, "stage")
    store = create_scratch_store(spark, "mart")
    checkpoint_dir = _new_checkpoint_folder(spark)
    files_df = read_all_archived_stage_files(spark, data_dir)
    with use_cluster_parallelism(spark):
        for (run_no,) in sorted(files_df.select("run_no").distinct().collect()):
            restore_files(files_df.filter(F.col("run_no") == run_no), stage_dir)
            mart.start_stage_to_mart(
                spark, stage_dir, store.location, checkpoint_dir
            ).awaitTermination()
    facts_df = enrich_facts(
        store, store.read(AUDITED_FACT), ["symbol", "market_cap", "company_run"]
    )
    loaded_run = F.greatest("run_no", "company_run").alias("loaded_run")
    return facts_df.select(
        "symbol", "market_cap", "week_date", *MEASURES, "run_no", loaded_run
    )


def stream_weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the daily feed and return the final weekly bars, with all late quotes and corrections applied."""
    store = create_scratch_store(spark, "bars")
    feed = replay_table(spark, data_dir, DAILY_QUOTES, month_start("received_at"))
    with use_cluster_parallelism(spark):
        quotes.start_weekly_bars(
            feed, store, _new_checkpoint_folder(spark)
        ).awaitTermination()
    return store.read(quotes.LIVE_BARS)


def stream_latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the daily feed and return each symbol's latest close and its change from the previous quoted day."""
    store = create_scratch_store(spark, "quotes")
    feed = replay_table(spark, data_dir, DAILY_QUOTES, month_start("received_at"))
    quotes.start_latest_quotes(
        feed, store, _new_checkpoint_folder(spark)
    ).awaitTermination()
    return store.read(quotes.LATEST_QUOTES)


def _ingest_archived_stage(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    stage_dir = new_scratch_folder(spark, "stage")
    staging_store = create_scratch_store(spark, "staging")
    batch_size = compute_files_per_batch(
        restore_stage_files(spark, data_dir, feed, stage_dir)
    )
    with use_cluster_parallelism(spark):
        ingest.start_ingest(
            feed,
            stage_dir,
            staging_store,
            _new_checkpoint_folder(spark),
            files_per_batch=batch_size,
        ).awaitTermination()
    return staging_store.read(get_loaded_records_table(feed))


def _new_checkpoint_folder(spark: SparkSession) -> str:
    return new_scratch_folder(spark, "progress")
