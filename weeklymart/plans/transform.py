"""Transform raw JSON objects into CSV stage files, processing each object exactly once.

A run claims the new objects, converts each kind, and only then marks the claim as consumed. Every step is committed to
the stage's transform log, so a restart resumes the same claim without repeating completed steps. Raw objects are never
modified or deleted. A quarantined object is reprocessed if it is redelivered under the same key.

The lists of new, consumed and quarantined objects grow with each delivery, so they use shuffle joins, not broadcasts.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weeklymart.feeds import FEEDS, Feed
from weeklymart.functions.conditions import first_matching_label
from weeklymart.operators.documents import flatten_documents, kind_of_document
from weeklymart.operators.frames import with_shuffle_hint, union_all
from weeklymart.schemas import Table
from weeklymart.session import run_concurrently
from weeklymart.sources.objects import list_objects, read_objects
from weeklymart.sources.stage import run_folder_name, write_stage_files
from weeklymart.sources.store import Part, TableStore

CLAIMED_OBJECTS = Table(
    "claimed_objects", {"object_key": "string", "size": "bigint", "modified": "bigint"}
)
CONSUMED_OBJECTS = CLAIMED_OBJECTS.named("consumed_objects")
QUARANTINED_DOCUMENTS = Table(
    "quarantined_documents",
    {
        "kind": "string",
        "object_key": "string",
        "run_no": "int",
        "reason": "string",
        "body": "string",
    },
)
# Previous quarantine records for documents that have since been redelivered.
SUPERSEDED_DOCUMENTS = QUARANTINED_DOCUMENTS.named("superseded_documents")
OUTGOING_FILES = Table("outgoing_files", {})


class InvalidDocumentsError(ValueError):
    """Raised when a strict run encounters documents that would otherwise be quarantined."""


def transform_log(spark: SparkSession, stage: str) -> TableStore:
    """Return the transform's store of claimed and consumed objects, converted records and quarantined documents."""
    return TableStore(spark, f"{stage}/transform_log")


def get_converted_records_table(feed: Feed) -> Table:
    """Return the log table that holds a feed's typed records and their source object keys."""
    types = {
        column: sql_type.replace("timestamp_ntz", "date")
        for column, sql_type in feed.record_types.items()
    }
    return Table(
        f"converted_{feed.kind}_records",
        {"object_key": "string", "run_no": "int", **types},
    )


def transform(
    spark: SparkSession, raw: str, stage: str, strict: bool = False
) -> int | None:
    """Resume an interrupted run, or convert all new documents. Return the run number, or None if no run started.

    With `strict`, an invalid document fails the run. To resume, fix the document in place or rerun
    without `strict`.
    """
    claim_documents(spark, raw, stage)
    return convert_claimed_documents(spark, raw, stage, strict)


def claim_documents(
    spark: SparkSession, raw: str, stage: str, require_both_kinds: bool = False
) -> str | None:
    """Claim new documents for a run, unless one is in progress. Return the `missing_kind` if no run can start."""
    log = transform_log(spark, stage)
    if log.parts(CLAIMED_OBJECTS):
        return None
    claimed_parts = list_new_documents(log, raw)
    if len(claimed_parts) < (len(FEEDS) if require_both_kinds else 1):
        return missing_kind([part.partition for part in claimed_parts])
    log.publish(claimed_parts, batch=f"run-{get_next_run_no(log)}.claimed")
    return None


def convert_claimed_documents(
    spark: SparkSession, raw: str, stage: str, strict: bool = False
) -> int | None:
    """Convert and consume the claimed documents. Return the run number, or None if nothing is claimed."""
    log = transform_log(spark, stage)
    if not (claimed_parts := log.parts(CLAIMED_OBJECTS)):
        return None
    run_no = get_next_run_no(log)
    feeds_by_kind = {feed.kind: feed for feed in FEEDS}

    def convert_part(claimed_part: Part) -> None:
        object_groups = read_objects(log.read(CLAIMED_OBJECTS, [claimed_part]), raw)
        groups_with_run_no = (
            objects.withColumn("run_no", F.lit(run_no)) for objects in object_groups
        )
        _convert(
            log,
            groups_with_run_no,
            feeds_by_kind[claimed_part.partition],
            stage,
            run_no,
            strict,
        )

    run_concurrently(spark, *(partial(convert_part, part) for part in claimed_parts))
    consumed_parts = [
        Part.of(CONSUMED_OBJECTS.name, part.folder, str(run_no))
        for part in claimed_parts
    ]
    rewritten_parts, retired_parts = _clear_quarantine(log, claimed_parts, run_no)
    log.publish(
        [*consumed_parts, *rewritten_parts],
        [*claimed_parts, *retired_parts],
        f"run-{run_no}.consumed",
    )
    return run_no


def get_next_run_no(log: TableStore) -> int:
    """Return the number of the run in progress, or of the next run if there is none."""
    latest_run_no = max(
        (int(part.partition or 0) for part in log.parts(CONSUMED_OBJECTS)), default=0
    )
    return next(
        run_no
        for run_no in count(latest_run_no + 1)
        if not log.is_published(f"run-{run_no}.consumed")
    )


def missing_kind(kinds: Collection[str]) -> str | None:
    """Return the document kind missing from `kinds`, `both` if both are missing, or None if neither is."""
    missing = [feed.kind for feed in FEEDS if feed.kind not in kinds]
    return "both" if len(missing) > 1 else next(iter(missing), None)


def convert_documents(
    objects: DataFrame, feed: Feed, stage: str, run_no: int, strict: bool = False
) -> DataFrame:
    """Write the feed's documents in `objects` to the run's stage folder and return the records written.

    Documents are parsed once. Invalid ones are quarantined, and the CSV folder becomes visible only when complete.
    Idempotent per run: calling again with the same `run_no` only completes any unfinished work.
    """
    log = transform_log(objects.sparkSession, stage)
    table = get_converted_records_table(feed)
    return log.read(
        table,
        log.parts(table, batch=_convert(log, [objects], feed, stage, run_no, strict)),
    )


def write_converted(store: TableStore, flattened: DataFrame, feed: Feed) -> list[Part]:
    """Write each flattened row to the converted records table or the quarantine table, without publishing."""
    table_name = F.when(
        F.isnull("reason"), get_converted_records_table(feed).name
    ).otherwise(QUARANTINED_DOCUMENTS.name)
    return store.write_split(flattened, table_name)


def get_conversion_outcomes(objects: DataFrame, stage: str) -> DataFrame:
    """Return the current `outcome` (converted, quarantined, skipped) and `rows_written` per `kind` and `object_key`."""
    log = transform_log(objects.sparkSession, stage)
    join_keys = ["kind", "object_key"]
    converted = _count_converted_rows(log).select(
        *join_keys, F.lit("converted").alias("outcome"), "rows_written"
    )
    quarantined = log.read(QUARANTINED_DOCUMENTS).select(
        *join_keys, F.lit("quarantined"), F.lit(0)
    )
    outcomes = objects.select(*join_keys).join(
        converted.union(quarantined), join_keys, "left"
    )
    return outcomes.fillna({"outcome": "skipped", "rows_written": 0})


def build_recovery_report(spark: SparkSession, stage: str) -> DataFrame:
    """Report whether each consumed `kind` and `object_key` was converted, recovered later or is still quarantined.

    `first_reason` and `last_reason` are the rejection reasons for the object's first and latest versions.
    `rows_written` is the number of its records written to the stage.
    """
    log = transform_log(spark, stage)
    join_keys = ["kind", "object_key"]
    superseded = (
        log.read(SUPERSEDED_DOCUMENTS)
        .groupBy(*join_keys)
        .agg(F.min_by("reason", "run_no").alias("earlier_reason"))
    )
    quarantined = log.read(QUARANTINED_DOCUMENTS).select(
        *join_keys, F.col("reason").alias("last_reason")
    )
    latest = _count_converted_rows(log).unionByName(
        quarantined, allowMissingColumns=True
    )
    objects = latest.join(with_shuffle_hint(superseded), join_keys, "left")
    outcome_rules = {
        "quarantined": F.isnotnull("last_reason"),
        "recovered": F.isnotnull("earlier_reason"),
    }
    return objects.fillna({"rows_written": 0}).select(
        *join_keys,
        first_matching_label(outcome_rules, otherwise="converted").alias("outcome"),
        F.coalesce("earlier_reason", "last_reason").alias("first_reason"),
        "last_reason",
        "rows_written",
    )


def list_new_documents(log: TableStore, raw: str) -> list[Part]:
    """Persist the listing of pending documents as one unpublished part per non-empty kind.

    A document is pending if no run has consumed it, or if it is quarantined and its size or modification time changed.
    """
    listing = list_objects(log.spark, raw, [feed.raw_prefix for feed in FEEDS]).filter(
        kind_of_document().isNotNull()
    )
    quarantined = log.read(QUARANTINED_DOCUMENTS).select("object_key", "reason")
    consumed = with_shuffle_hint(
        log.read(CONSUMED_OBJECTS).join(
            with_shuffle_hint(quarantined), "object_key", "left"
        )
    )
    is_unchanged = (listing["size"] == consumed["size"]) & (
        listing.modified == consumed.modified
    )
    pending = listing.join(
        consumed,
        (listing.object_key == consumed.object_key)
        & (consumed.reason.isNull() | is_unchanged),
        "anti",
    )
    return log.write_partitions(
        CLAIMED_OBJECTS, pending.hint("rebalance"), kind=kind_of_document()
    )


def _convert(
    log: TableStore,
    object_groups: Iterable[DataFrame],
    feed: Feed,
    stage: str,
    run_no: int,
    strict: bool,
) -> str:
    """Convert a run's objects for one feed and return the step's batch name."""
    batch = f"run-{run_no}.{feed.kind}"
    if not log.is_published(batch):
        parts = [
            part
            for objects in object_groups
            for part in write_converted(log, flatten_documents(objects, feed), feed)
        ]
        quarantine_folders = [
            part.folder for part in parts if part.table == QUARANTINED_DOCUMENTS.name
        ]
        if strict and quarantine_folders:
            raise InvalidDocumentsError(
                f"run {run_no} holds unusable {feed.kind} documents; see {quarantine_folders[0]}"
            )
        outgoing_part = Part.of(
            OUTGOING_FILES.name, log.new_folder(OUTGOING_FILES.name)
        )
        write_stage_files(
            log.read(get_converted_records_table(feed), parts),
            feed,
            outgoing_part.folder,
        )
        log.publish([*parts, outgoing_part], batch=batch)
    for outgoing_part in log.parts(OUTGOING_FILES, batch=batch):
        log.files.move_folder(
            outgoing_part.folder,
            f"{feed.stage_folder(stage)}/{run_folder_name(run_no)}",
        )
    return batch


def _clear_quarantine(
    log: TableStore, claimed_parts: list[Part], run_no: int
) -> tuple[list[Part], list[Part]]:
    """Return the parts to add and retire in order to supersede earlier runs' quarantine records for claimed keys."""
    current_parts = log.parts(QUARANTINED_DOCUMENTS, batch=f"run-{run_no}")
    previous_parts = [
        part for part in log.parts(QUARANTINED_DOCUMENTS) if part not in current_parts
    ]
    claimed = log.read(CLAIMED_OBJECTS, claimed_parts).select(
        "object_key", F.lit(SUPERSEDED_DOCUMENTS.name).alias("side")
    )
    flagged = log.read(QUARANTINED_DOCUMENTS, previous_parts).join(
        with_shuffle_hint(claimed), "object_key", "left"
    )
    if not previous_parts or flagged.filter(F.isnotnull("side")).isEmpty():
        return [], []
    return (
        log.write_split(flagged, F.coalesce("side", F.lit(QUARANTINED_DOCUMENTS.name))),
        previous_parts,
    )


def _count_converted_rows(log: TableStore) -> DataFrame:
    records = (
        log.read(get_converted_records_table(feed)).select(
            F.lit(feed.kind).alias("kind"), "object_key"
        )
        for feed in FEEDS
    )
    return (
        union_all(records)
        .groupBy("kind", "object_key")
        .agg(F.count("*").alias("rows_written"))
    )
