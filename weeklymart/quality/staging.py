"""Quality reports on the staged rows that a merge would duplicate, drop or ignore."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weeklymart.functions.conditions import any_null, first_matching_label
from weeklymart.operators.frames import fits_broadcast, with_shuffle_hint
from weeklymart.operators.joins import (
    distinct_keys_with_flag,
    join_lookup,
    repartition_for_agg_and_join,
    sample_for_skew,
    split_skewed_keys,
    repartition_by_keys,
    anti_join,
)
from weeklymart.operators.latest import newest_prices, newest_profiles
from weeklymart.operators.star import join_weeks_to_dimensions, with_company, with_date
from weeklymart.schemas import (
    BAR_KEY,
    FACT_KEY,
    MEASURES,
    PROFILE_ATTRIBUTES,
    STOCK_INFO,
)

# Keep correlated columns adjacent to improve shuffle compression.
_BAR_ID_COLUMNS = ["run_no", "symbol", "company_id", "date_id", "week_date"]


def find_duplicate_keys(prices: DataFrame) -> DataFrame:
    """Return the (symbol, week_date) keys staged more than once. `versions` > 1 indicates conflicting rows.

    Most symbols have too few duplicates per file to benefit from partial aggregation, so their rows are shuffled
    once, unaggregated. Skewed symbols use two-stage aggregation so that no single task receives all their rows.
    """
    non_skewed, skewed = split_skewed_keys(prices.filter(~any_null(*BAR_KEY)), "symbol")
    return _count_duplicates_with_window(non_skewed).unionByName(
        _count_duplicates_in_two_stages(skewed)
    )


def find_orphan_symbols(
    prices: DataFrame, profiles: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return staged symbols with no company, suggesting a known symbol that matches once trimmed and uppercased."""
    known_symbols = _get_known_symbols(profiles, companies)
    normalized_symbol = F.translate(F.trim("symbol"), ascii_lowercase, ascii_uppercase)
    suggestions = known_symbols.groupBy(normalized_symbol.alias("spelling")).agg(
        F.min("symbol").alias("likely_symbol")
    )
    return (
        anti_join(prices.filter(F.isnotnull("symbol")), known_symbols, ["symbol"])
        .groupBy("symbol")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("week_date").alias("dates"),
            F.min("week_date").alias("first_week"),
            F.max("week_date").alias("last_week"),
        )
        .withColumn("spelling", normalized_symbol)
        .join(suggestions, "spelling", "left")
        .drop("spelling")
    )


def preview_merge(
    prices: DataFrame,
    profiles: DataFrame,
    facts: DataFrame,
    companies: DataFrame,
    dates: DataFrame,
) -> DataFrame:
    """Count the staged prices per run that a load into the current mart would drop, ignore or insert.

    Prices are shuffled once, by symbol, and joined to a lookup with one row of stored weeks per symbol. Skewed
    symbols are pre-aggregated by run and key to keep the partitions balanced.
    """
    run_key = [*BAR_KEY, "run_no"]
    non_skewed, skewed = split_skewed_keys(prices.select(*run_key), "symbol")
    row_counts = non_skewed.withColumn("count", F.lit(1)).unionByName(
        skewed.groupBy(*run_key).count()
    )
    is_first = F.row_number().over(Window.partitionBy(*run_key).orderBy("count")) == 1
    staged = repartition_by_keys(row_counts, ["symbol"]).withColumn(
        "is_first", is_first
    )
    weeks_by_symbol = with_shuffle_hint(
        _get_stored_weeks_by_symbol(profiles, facts, companies, dates)
    )

    is_stored = F.array_contains("stored_weeks", F.col("week_date"))
    rules = {
        "null_key": any_null(*BAR_KEY),
        "no_company": F.isnull("is_known"),
        "already_stored": is_stored,
    }
    outcome = F.col("fate")
    totals = (
        F.sum(F.when(outcome == name, F.col("count")).otherwise(0)).alias(name)
        for name in [*rules, "to_insert"]
    )
    is_new_key = (outcome == "to_insert") & F.col("is_first")
    return (
        join_lookup(
            staged, weeks_by_symbol, ["symbol"], "left", sample_for_skew(non_skewed)
        )
        .withColumn("fate", first_matching_label(rules, otherwise="to_insert"))
        .groupBy("run_no")
        .agg(
            F.sum("count").alias("staged_rows"),
            *totals,
            F.count_if(is_new_key).alias("new_keys"),
        )
    )


def find_restatements(
    prices: DataFrame, facts: DataFrame, companies: DataFrame, dates: DataFrame
) -> DataFrame:
    """Return facts that differ from the latest staged bar for their symbol and date, listing the changed measures."""
    staged_measures = (
        F.col(measure).alias(f"staged_{measure}") for measure in MEASURES
    )
    staged = _get_latest_bars_with_ids(prices, companies, dates).select(
        *_BAR_ID_COLUMNS, *staged_measures
    )
    changed_measures = (
        F.when(~F.equal_null(measure, f"staged_{measure}"), measure)
        for measure in MEASURES
    )
    compared = join_lookup(facts, staged, FACT_KEY).select(
        *FACT_KEY,
        *BAR_KEY,
        "run_no",
        F.col("close_price").alias("stored_close"),
        F.col("staged_close_price").alias("staged_close"),
        F.col("stock_volume").alias("stored_volume"),
        F.col("staged_stock_volume").alias("staged_volume"),
        F.concat_ws(",", *changed_measures).alias("changed_columns"),
    )
    return compared.filter(F.col("changed_columns") != "")


def find_ignored_changes(profiles: DataFrame, companies: DataFrame) -> DataFrame:
    """Return one row per stored company row and attribute that differs from the symbol's latest staged profile."""
    latest = newest_profiles(profiles).select(
        "symbol", "run_no", F.struct(*PROFILE_ATTRIBUTES).alias("staged")
    )
    value_pairs = (
        F.struct(
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("stored_value"),
            F.col(f"staged.{column}").cast("string").alias("staged_value"),
        )
        for column in PROFILE_ATTRIBUTES
    )
    return (
        join_lookup(companies, latest, ["symbol"])
        .select("company_id", "symbol", "run_no", F.inline(F.array(*value_pairs)))
        .filter(~F.equal_null("stored_value", "staged_value"))
        .select(
            "company_id",
            "column_name",
            "symbol",
            "stored_value",
            "staged_value",
            "run_no",
        )
    )


def _count_duplicates_with_window(prices: DataFrame) -> DataFrame:
    """Count versions and runs per duplicate key with dense ranks, taking the totals from its last row in run order."""
    # Partitioning by symbol and year compresses better than partitioning by individual week.
    partitioned = prices.withColumn("year", F.year("week_date")).repartition(
        "symbol", "year"
    )
    key_window = Window.partitionBy(*BAR_KEY, "year")
    by_run = key_window.orderBy("run_no")
    by_version = key_window.orderBy(*MEASURES)
    same_key = by_version.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    same_run = by_run.rangeBetween(Window.currentRow, Window.currentRow)
    return (
        partitioned.withColumns(
            {
                "version": F.dense_rank().over(by_version),
                "row_count": F.count("*").over(same_key),
            }
        )
        .filter(F.col("row_count") > 1)
        .withColumn("rows_in_run", F.count("*").over(same_run))
        .select(
            *BAR_KEY,
            "row_count",
            F.max("version").over(by_run).cast("bigint").alias("versions"),
            F.dense_rank().over(by_run).cast("bigint").alias("runs"),
            F.max("rows_in_run").over(by_run).alias("most_in_one_run"),
            F.row_number().over(by_run).alias("position"),
        )
        .filter(F.col("position") == F.col("row_count"))
        .drop("position")
    )


def _count_duplicates_in_two_stages(prices: DataFrame) -> DataFrame:
    """Count duplicates with a two-stage aggregation that spreads even one key's runs and versions across all tasks."""
    run_key = [*BAR_KEY, "run_no"]
    version_key = [*BAR_KEY, *MEASURES]
    rows_in_run = F.when(F.grouping("run_no") == 0, F.count("*"))
    return (
        prices.groupingSets([run_key, version_key], *run_key, *MEASURES)
        .agg(rows_in_run.alias("rows_in_run"))
        .groupBy(*BAR_KEY)
        .agg(
            F.sum("rows_in_run").alias("row_count"),
            F.count_if(F.isnull("rows_in_run")).alias("versions"),
            F.count("rows_in_run").alias("runs"),
            F.max("rows_in_run").alias("most_in_one_run"),
        )
        .filter(F.col("row_count") > 1)
    )


def _get_latest_bars_with_ids(
    prices: DataFrame, companies: DataFrame, dates: DataFrame
) -> DataFrame:
    """Return the latest staged bars with their dimension IDs, reusing the first join shuffle to deduplicate.

    Use the fact join's shuffle if companies can be broadcast and the dimension IDs are unique (rows sharing an ID
    would be collapsed). Otherwise, use the company join's shuffle. In both cases, skewed symbols are first reduced
    to one bar per date.
    """
    non_skewed, skewed = split_skewed_keys(prices.select(*STOCK_INFO.columns), "symbol")
    bars = non_skewed.unionByName(newest_prices(skewed))
    companies = companies.select("symbol", "company_id")
    if (
        fits_broadcast(companies)
        and _is_unique(companies, "company_id")
        and _is_unique(dates, "date_id")
    ):
        keyed_bars = join_weeks_to_dimensions(bars, companies, dates).select(
            "loaded_at", *_BAR_ID_COLUMNS, *MEASURES
        )
        return newest_prices(
            repartition_for_agg_and_join(keyed_bars, FACT_KEY), FACT_KEY
        )
    return join_weeks_to_dimensions(
        newest_prices(repartition_for_agg_and_join(bars, ["symbol"])), companies, dates
    )


def _is_unique(df: DataFrame, column: str) -> bool:
    return df.groupBy(column).count().filter(F.col("count") > 1).isEmpty()


def _get_stored_weeks_by_symbol(
    profiles: DataFrame, facts: DataFrame, companies: DataFrame, dates: DataFrame
) -> DataFrame:
    """Return one row per known symbol with its set of fact dates. The date dimension bounds the size of each set."""
    stored_weeks = F.collect_set("week_date").alias("stored_weeks")
    per_company = (
        with_date(facts, dates, ["week_date"]).groupBy("company_id").agg(stored_weeks)
    )
    # A symbol can have any number of company rows, so explode their date sets to distribute the merge across tasks.
    with_symbols = repartition_by_keys(
        with_company(per_company, companies, ["symbol"]), ["symbol", "company_id"]
    )
    symbol_weeks = with_symbols.select(
        "symbol", F.explode("stored_weeks").alias("week_date")
    )
    return (
        distinct_keys_with_flag(
            _get_known_symbols(profiles, companies), ["symbol"], "is_known"
        )
        .unionByName(symbol_weeks, allowMissingColumns=True)
        .groupBy("symbol")
        .agg(F.bool_or("is_known").alias("is_known"), stored_weeks)
    )


def _get_known_symbols(profiles: DataFrame, companies: DataFrame) -> DataFrame:
    return profiles.select("symbol").union(companies.select("symbol"))
