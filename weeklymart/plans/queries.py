"""Batch jobs exposed as functions that take a Spark session and a data directory.

Each function runs its job in the shared scratch folder, on a copy of the input tables or on the archived files, and
returns the job's stored output. The data directory is never modified, so these serve as dry runs of a real load.
"""

from __future__ import annotations

from contextlib import suppress
from datetime import UTC

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weeklymart.feeds import COMPANIES, PRICES, Feed
from weeklymart.operators.bars import roll_up_weeks
from weeklymart.operators.documents import (
    extract_entry_texts,
    kind_of_document,
    parse_documents,
)
from weeklymart.operators.frames import union_all
from weeklymart.operators.joins import semi_join
from weeklymart.operators.keys import assign_new_symbol_keys
from weeklymart.operators.star import with_date
from weeklymart.plans import (
    build,
    compact,
    export,
    extract,
    full_run,
    gate,
    history,
    increment,
    reclaim,
    redrive,
    screened,
    staging,
    transform,
    upsert,
)
from weeklymart.plans.views import (
    enrich_facts,
    read_added_rows,
    read_with_is_new_flag,
    compute_totals_by_symbol,
)
from weeklymart.schemas import (
    AUDITED_FACT,
    COMPANY_INFO,
    DAILY_QUOTES,
    DIM_COMPANY,
    DIM_DATE,
    FACT,
    FACT_KEY,
    MART_TABLES,
    MEASURE_TYPES,
    PROFILE_COLUMNS,
    STAGING_TABLES,
    STOCK_INFO,
    SYMBOL_UNIVERSE,
)
from weeklymart.sources.archive import (
    read_all_archived_documents,
    read_archived_documents,
    read_all_archived_stage_files,
    restore_files,
    restore_stage_files,
)
from weeklymart.sources.objects import list_objects, read_objects
from weeklymart.sources.scratch import materialize, new_scratch_folder
from weeklymart.sources.tables import (
    attach_tables,
    copy_tables,
    deep_clone_tables,
    read_table,
    read_tables,
    create_scratch_store,
    shallow_clone_tables,
)


def weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the daily feed into weekly bars, applying corrections and ignoring duplicate messages."""
    return roll_up_weeks(read_table(spark, data_dir, DAILY_QUOTES)).drop("week_start")


def universe_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the staged prices to symbols that are on a watch list."""
    return semi_join(
        *read_tables(spark, data_dir, STOCK_INFO, SYMBOL_UNIVERSE), ["symbol"]
    )


def extract_price_documents(
    spark: SparkSession, data_dir: str, raw: str | None = None
) -> DataFrame:
    """Write one weekly-series document per watched symbol to the raw zone, and read the bars back."""
    raw = raw or new_scratch_folder(spark, "raw")
    prefix = extract.extract_prices(
        *read_tables(spark, data_dir, DAILY_QUOTES, SYMBOL_UNIVERSE), raw
    )
    entries = _read_landed_documents(spark, raw, prefix, PRICES).withColumn(
        "entry", F.explode("entries")
    )
    types = {"week_date": "date", **MEASURE_TYPES}
    typed_columns = (
        text.try_cast(types[name]).alias(name)
        for name, text in extract_entry_texts(F.col("entry")).items()
    )
    return entries.select("object_key", "symbol", *typed_columns)


def extract_company_documents(
    spark: SparkSession, data_dir: str, raw: str | None = None
) -> DataFrame:
    """Write each watched symbol's latest profile to the raw zone as a document, and read the profiles back."""
    raw = raw or new_scratch_folder(spark, "raw")
    prefix = extract.extract_companies(
        *read_tables(spark, data_dir, COMPANY_INFO, SYMBOL_UNIVERSE), raw
    )
    return _read_landed_documents(spark, raw, prefix, COMPANIES).select(
        "object_key", *PROFILE_COLUMNS
    )


def transform_price_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw price documents into the CSV stage and return the typed bars with their source object keys."""
    documents = read_archived_documents(spark, data_dir, PRICES)
    return transform.convert_documents(
        documents, PRICES, new_scratch_folder(spark, "stage"), run_no=1
    ).drop("run_no")


def transform_company_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage ten fields of each raw company document as CSV and return the typed profiles with their object keys."""
    documents = read_archived_documents(spark, data_dir, COMPANIES)
    return transform.convert_documents(
        documents, COMPANIES, new_scratch_folder(spark, "stage"), run_no=1
    ).drop("run_no")


def transform_and_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore all archived raw objects, run the full transform, and return each object's conversion outcome."""
    raw = new_scratch_folder(spark, "raw")
    stage = new_scratch_folder(spark, "stage")
    objects = read_all_archived_documents(spark, data_dir)
    restore_files(objects, raw)
    transform.transform(spark, raw, stage)
    return transform.get_conversion_outcomes(objects, stage)


def copy_price_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the price CSV files and return the staged rows with their source file paths."""
    return _copy_archived_stage(spark, data_dir, PRICES)


def copy_company_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the company CSV files and return the staged rows with their source file paths."""
    return _copy_archived_stage(spark, data_dir, COMPANIES)


def company_stage_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged profiles as CSV, partitioned by run, and read them back."""
    return _export_and_reload(spark, data_dir, COMPANIES)


def price_stage_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged prices as CSV, partitioned by run, and read them back."""
    return _export_and_reload(spark, data_dir, PRICES)


def dim_date_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new date dimension from the distinct staged dates."""
    mart = create_scratch_store(spark, "mart")
    build.build_date_dimension(mart, read_table(spark, data_dir, STOCK_INFO))
    return mart.read(DIM_DATE)


def dim_company_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new company dimension from the distinct staged profiles."""
    mart = create_scratch_store(spark, "mart")
    build.build_company_dimension(mart, read_table(spark, data_dir, COMPANY_INFO))
    return mart.read(DIM_COMPANY)


def build_initial_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from the staging tables and return the facts with symbol, market cap and date."""
    mart = create_scratch_store(spark, "mart")
    build.build_mart(mart, *read_tables(spark, data_dir, *STAGING_TABLES))
    return enrich_facts(mart, mart.read(FACT), ["symbol", "market_cap"])


def create_mart_from_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new star schema from both CSV stages and return the facts with company and calendar columns."""
    stage = new_scratch_folder(spark, "stage")
    mart = create_scratch_store(spark, "mart")
    restore_files(read_all_archived_stage_files(spark, data_dir), stage)
    build.create_mart(spark, stage, mart.location)
    company_columns = ["symbol", "company_name", "market_cap"]
    date_columns = ["week_date", "cal_year", "day_of_week"]
    return enrich_facts(mart, mart.read(FACT), company_columns, date_columns)


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive, deterministic surrogate keys to new staged symbols, starting after the highest company id."""
    return assign_new_symbol_keys(
        *read_tables(spark, data_dir, STOCK_INFO, COMPANY_INFO, DIM_COMPANY)
    )


def merge_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension after an insert-only merge of the staged dates, with new rows flagged."""
    mart = shallow_clone_tables(spark, data_dir, DIM_DATE, STOCK_INFO)
    batch = staging.get_staged_batch(mart)
    increment.merge_dates(mart, batch.prices, batch.name)
    return read_with_is_new_flag(mart, DIM_DATE, batch.name)


def merge_dim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company dimension after an insert-only merge of the staged profiles, with new rows flagged."""
    mart = shallow_clone_tables(spark, data_dir, DIM_COMPANY, COMPANY_INFO)
    batch = staging.get_staged_batch(mart)
    increment.merge_companies(mart, batch.profiles, batch.name)
    return read_with_is_new_flag(mart, DIM_COMPANY, batch.name)


def load_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all staged rows as one batch and return the fact table with new rows flagged."""
    staged = shallow_clone_tables(spark, data_dir, *STAGING_TABLES)
    mart = shallow_clone_tables(spark, data_dir, *MART_TABLES)
    batch_name = increment.load_staged(spark, staged.location, mart.location)
    return enrich_facts(
        mart, read_with_is_new_flag(mart, FACT, batch_name), ["symbol", "market_cap"]
    )


def load_screened_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid rows, load the latest valid record per key, and return the inserted facts."""
    staged = shallow_clone_tables(spark, data_dir, *STAGING_TABLES)
    mart = shallow_clone_tables(spark, data_dir, *MART_TABLES)
    batch_name = screened.load_screened(spark, staged.location, mart.location)
    return enrich_facts(
        mart, read_added_rows(mart, AUDITED_FACT, batch_name), ["symbol", "market_cap"]
    ).drop(*FACT_KEY)


def load_runs_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged runs sequentially and return the new facts, each with the run that inserted it."""
    staged = shallow_clone_tables(spark, data_dir, *STAGING_TABLES)
    mart = shallow_clone_tables(spark, data_dir, *MART_TABLES)
    batch_names = increment.load_staged_runs(spark, staged.location, mart.location)
    inserted = enrich_facts(
        mart,
        read_added_rows(mart, AUDITED_FACT, *batch_names),
        ["symbol", "market_cap"],
    )
    return inserted.select(
        "run_no", "symbol", "market_cap", "week_date", *MEASURE_TYPES
    )


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure after the dimension merges, resume the load, replay the batch, and return totals by symbol."""
    staged = shallow_clone_tables(spark, data_dir, *STAGING_TABLES)
    mart = shallow_clone_tables(spark, data_dir, *MART_TABLES)
    increment.merge_dimensions(mart, staging.get_staged_batch(staged))
    increment.load_staged(spark, staged.location, mart.location)
    attach_tables(staged, data_dir, *STAGING_TABLES)
    increment.load_staged(spark, staged.location, mart.location)
    return compute_totals_by_symbol(mart)


def documents_to_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw documents through the CSV stage into the mart and return the inserted facts."""
    raw = new_scratch_folder(spark, "raw")
    mart = shallow_clone_tables(spark, data_dir, *MART_TABLES)
    restore_files(read_all_archived_documents(spark, data_dir), raw)
    batch_name = full_run.load_documents(
        spark, raw, new_scratch_folder(spark, "stage"), mart.location
    ).batch
    return enrich_facts(
        mart,
        read_added_rows(mart, FACT, batch_name),
        ["symbol", "company_name", "market_cap"],
    )


def watch_list_to_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract, transform, stage and merge the watched symbols end to end, and return the inserted facts."""
    raw = new_scratch_folder(spark, "raw")
    stage = new_scratch_folder(spark, "stage")
    mart = shallow_clone_tables(spark, data_dir, *MART_TABLES)
    full_run.extract_delivery(
        *read_tables(spark, data_dir, DAILY_QUOTES, COMPANY_INFO, SYMBOL_UNIVERSE), raw
    )
    batch_name = full_run.load_documents(spark, raw, stage, mart.location).batch
    inserted = enrich_facts(
        mart,
        read_added_rows(mart, FACT, batch_name),
        ["symbol", "company_name", "market_cap"],
    )
    return inserted.drop(*FACT_KEY)


def run_gated_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived runs in order, gated on file arrival, and return each run's load counts or failure reason."""
    raw = new_scratch_folder(spark, "raw")
    stage = new_scratch_folder(spark, "stage")
    mart = shallow_clone_tables(spark, data_dir, *MART_TABLES)
    objects = read_all_archived_documents(spark, data_dir)
    documents = objects.filter(F.col("kind") == kind_of_document())
    for run in (
        objects.groupBy("run_no")
        .agg(F.min("landed_at").alias("start"))
        .toArrow()
        .sort_by("run_no")
        .to_pylist()
    ):
        restore_files(documents.filter(F.col("run_no") == run["run_no"]), raw)
        replay_kwargs = {
            "run_no": run["run_no"],
            "started_at": run["start"].replace(tzinfo=UTC),
            "landings": documents,
        }
        with suppress(gate.GateTimeout):
            gate.gated_load(spark, raw, stage, mart.location, **replay_kwargs)
    return transform.transform_log(spark, stage).read(gate.RUN_OUTCOMES)


def upsert_restated_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest staged bar per symbol and week, and return the fact table with each row's outcome."""
    mart = shallow_clone_tables(spark, data_dir, *MART_TABLES)
    facts = upsert.upsert_prices(mart, read_table(spark, data_dir, STOCK_INFO))
    facts_with_date = with_date(facts, mart.read(DIM_DATE), ["week_date"], "left")
    return facts_with_date.select(*FACT_KEY, "week_date", *MEASURE_TYPES, "outcome")


def upsert_company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest profile per symbol and return the company dimension with each row's outcome."""
    mart = shallow_clone_tables(spark, data_dir, DIM_COMPANY)
    return upsert.upsert_profiles(mart, read_table(spark, data_dir, COMPANY_INFO)).drop(
        "run_no"
    )


def company_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each staged profile with its effective run range (SCD Type 2)."""
    return history.write_company_history(
        create_scratch_store(spark, "history"),
        read_table(spark, data_dir, COMPANY_INFO),
    )


def prices_with_profile_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged closing price with the sector and market cap as of its load time, with no look-ahead."""
    prices, profiles = read_tables(spark, data_dir, *STAGING_TABLES)
    close_prices = prices.select(
        "symbol", "week_date", "close_price", "run_no", "loaded_at"
    )
    return history.with_profile_as_of(close_prices, profiles)


def redrive_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redrive prices staged before their company and return them with their status: waiting, resent or recovered."""
    staged = shallow_clone_tables(spark, data_dir, *STAGING_TABLES)
    redrive.redrive(staged, read_table(spark, data_dir, DIM_COMPANY))
    return redrive.held_prices(staged)


def compact_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the mart to one company row per symbol and one bar per company and week, and return the fact table."""
    mart = shallow_clone_tables(spark, data_dir, *MART_TABLES)
    compact.compact(mart)
    return enrich_facts(
        mart, mart.read(compact.COMPACTED_FACT).drop("run_no"), ["symbol"]
    )


def reclaim_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, upsert, restage the input and reclaim storage, then return each table's live and stored row counts."""
    staged = deep_clone_tables(spark, data_dir, *STAGING_TABLES)
    mart = deep_clone_tables(spark, data_dir, *MART_TABLES)
    prices = staged.read(STOCK_INFO)
    increment.load_staged(spark, staged.location, mart.location)
    upsert.upsert_prices(mart, prices)
    copy_tables(staged, data_dir, *STAGING_TABLES)
    freed = reclaim.reclaim(spark, staged.location, mart.location).bytes_freed
    return reclaim.storage_report(staged, STAGING_TABLES, freed).union(
        reclaim.storage_report(mart, MART_TABLES, freed)
    )


def export_mart_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema as one denormalized table, partitioned by year, and read it back."""
    folder = new_scratch_folder(spark, "export")
    export.export_years(folder, *read_tables(spark, data_dir, *MART_TABLES))
    return export.read_years(spark, folder)


def _read_landed_documents(
    spark: SparkSession, raw: str, prefix: str, feed: Feed
) -> DataFrame:
    listing = materialize(list_objects(spark, raw, [prefix]), "listing")
    return parse_documents(union_all(read_objects(listing, raw)), feed)


def _copy_archived_stage(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    folder = new_scratch_folder(spark, "stage")
    store = create_scratch_store(spark, "staging")
    restore_stage_files(spark, data_dir, feed, folder)
    staging.copy_folder(spark, feed, folder, store.location)
    return store.read(staging.get_loaded_records_table(feed))


def _export_and_reload(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    folder = new_scratch_folder(spark, "export")
    export.export_runs(folder, read_table(spark, data_dir, feed.staging), feed)
    return export.read_runs(spark, folder, feed)
