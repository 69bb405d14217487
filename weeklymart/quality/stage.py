"""File-level and record-level quality reports for the CSV stage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weeklymart.feeds import Feed
from weeklymart.functions.conditions import first_matching_label
from weeklymart.operators.frames import evaluate_once
from weeklymart.operators.joins import join_lookup
from weeklymart.operators.records import parse_stage_files
from weeklymart.sources.scratch import materialize


def count_records(files: DataFrame, feed: Feed) -> DataFrame:
    """Count total and accepted records per stage file, replacing the file body with its SHA-256 digest."""
    hashed_files = files.withColumns(
        {"kind": F.lit(feed.kind), "digest": F.unhex(F.sha2("body", 256))}
    )
    is_accepted = F.isnotnull("record") & F.isnull("reason")
    return (
        parse_stage_files(hashed_files, feed, keep_empty=True)
        .groupBy("kind", "file_path", "run_no", "landed_at", "digest")
        .agg(
            F.count("record").alias("records_seen"),
            F.count_if(is_accepted).alias("records_loaded"),
        )
    )


def build_load_history(record_counts: DataFrame) -> DataFrame:
    """Return each file's record counts and load `status`.

    If a file has records and duplicates the body of an earlier file of the same kind, `replay_of` is the original path.
    """
    files = materialize(record_counts, "stage-files")
    seen = F.col("records_seen")
    loaded = F.col("records_loaded")
    earliest_path = F.min_by("file_path", F.struct("landed_at", "file_path"))
    originals = (
        files.filter(seen > 0)
        .groupBy("kind", "digest")
        .agg(earliest_path.alias("original"))
    )
    status = first_matching_label(
        {"empty": seen == 0, "loaded": loaded == seen, "failed": loaded == 0},
        "partly_loaded",
    )
    replay_of = F.nullif("original", "file_path")
    return join_lookup(files, originals, ["kind", "digest"], "left").select(
        "kind",
        "file_path",
        "run_no",
        seen,
        loaded,
        status.alias("status"),
        replay_of.alias("replay_of"),
    )


def find_rejected_records(files: DataFrame, feed: Feed) -> DataFrame:
    """Return the records that a load would reject, with their file path, rejection reason and raw text."""
    rejected = evaluate_once(
        parse_stage_files(files, feed), "reason", F.col("reason")
    ).filter(F.isnotnull("reason"))
    return rejected.select(
        F.lit(feed.kind).alias("kind"), "file_path", "run_no", "reason", "record"
    )
