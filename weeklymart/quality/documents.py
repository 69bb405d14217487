"""Data quality checks for raw documents: invalid documents, cast failures and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weeklymart.feeds import COMPANIES, METRIC_KEYS, PRICES, Feed
from weeklymart.functions.conditions import first_matching_label
from weeklymart.functions.json_text import deduplicate_keys, parse_json_object
from weeklymart.operators.documents import (
    extract_entry_texts,
    parse_entry_values,
    is_document,
    parse_documents,
)
from weeklymart.operators.frames import evaluate_once
from weeklymart.sources.scratch import materialize

_FIELD_NAMES = {"week_date": "date", **METRIC_KEYS}


def find_invalid_documents(objects: DataFrame, feed: Feed) -> DataFrame:
    """Return the feed's documents that cannot be converted, each with its first rejection reason and full body."""
    invalid_documents = parse_documents(objects, feed).filter(F.isnotnull("reason"))
    return invalid_documents.select(
        F.lit(feed.kind).alias("kind"), "object_key", "run_no", "reason", "body"
    )


def count_cast_failures(price_objects: DataFrame) -> DataFrame:
    """Count missing and unparsable values per run and weekly entry field, and report the most common invalid value."""
    raw_values = extract_entry_texts(F.col("entry"))
    cast_results = (
        F.struct(
            F.lit(_FIELD_NAMES[column]).alias("field_name"),
            raw_values[column].isNull().alias("is_missing"),
            F.when(value.isNull(), raw_values[column]).alias("bad_text"),
        )
        for column, value in parse_entry_values(raw_values).items()
    )
    value_counts = (
        parse_documents(price_objects, PRICES)
        .select(
            "run_no",
            F.explode(F.when(F.isnull("reason"), F.col("entries"))).alias("entry"),
        )
        .select("run_no", F.inline(F.array(*cast_results)))
        .groupBy("run_no", "field_name", "is_missing", "bad_text")
        .count()
    )
    entry_count = F.col("count")
    is_unparsable = F.isnotnull("bad_text")
    return value_counts.groupBy("run_no", "field_name").agg(
        F.sum(entry_count).alias("entries"),
        F.sum(F.when(F.col("is_missing"), entry_count).otherwise(0)).alias("missing"),
        F.sum(F.when(is_unparsable, entry_count).otherwise(0)).alias("unreadable"),
        F.min_by(
            "bad_text", F.when(is_unparsable, F.struct(-entry_count, "bad_text"))
        ).alias("commonest_bad_text"),
    )


def detect_field_drift(company_objects: DataFrame) -> DataFrame:
    """Count each run's documents containing each top-level key seen in any run, and flag added or dropped keys."""
    parsed = evaluate_once(
        company_objects.filter(is_document(COMPANIES)),
        "members",
        parse_json_object("body"),
    )
    # Prepend a null sentinel member to each document so that the same pass also counts documents.
    members = F.array_prepend(deduplicate_keys(F.col("members")), F.lit(None))
    field_counts = materialize(
        parsed.filter(F.isnotnull("members"))
        .select("run_no", F.inline(members).alias("field_name", "value"))
        .groupBy("run_no", "field_name")
        .agg(
            F.count("*").alias("present"),
            F.count_if(F.isnull("value")).alias("null_values"),
        ),
        "field-tallies",
    )

    # Both collections hold one element per run.
    runs = (
        field_counts.filter(F.isnull("field_name"))
        .select(F.collect_list(F.struct("run_no", "present")))
        .scalar()
    )
    counts_by_run = F.map_from_entries(
        F.collect_list(F.struct("run_no", F.struct("present", "null_values")))
    )
    fields = (
        field_counts.filter(F.isnotnull("field_name"))
        .groupBy("field_name")
        .agg(counts_by_run.alias("by_run"))
    )

    run_counts = F.try_element_at("by_run", "run_no")
    count_columns = (
        F.coalesce(run_counts[name], F.lit(0)).alias(name)
        for name in ("present", "null_values")
    )
    is_present = F.col("present") > 0
    was_present = F.lag(is_present).over(
        Window.partitionBy("field_name").orderBy("run_no")
    )
    return (
        fields.withColumn("runs", runs)
        .select("field_name", "by_run", F.inline("runs").alias("run_no", "documents"))
        .select("run_no", "field_name", "documents", *count_columns)
        .withColumn(
            "drift",
            first_matching_label(
                {
                    "added": is_present & ~was_present,
                    "dropped": was_present & ~is_present,
                }
            ),
        )
    )
