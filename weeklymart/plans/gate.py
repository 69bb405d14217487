"""Arrival gate: a run loads only if both kinds of document arrive before the deadline, and raises otherwise.

Each run's outcome is recorded in the transform log, so a restarted run has the same outcome and loads nothing twice.
"""

from __future__ import annotations

import time
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weeklymart.feeds import ARRIVAL_TIMEOUT
from weeklymart.operators.documents import kind_of_document
from weeklymart.plans.full_run import finish_load
from weeklymart.plans.transform import (
    CLAIMED_OBJECTS,
    QUARANTINED_DOCUMENTS,
    list_new_documents,
    missing_kind,
    get_next_run_no,
    transform_log,
)
from weeklymart.schemas import FACT, Table
from weeklymart.sources.store import Part, TableStore

POLL_SECONDS = 60
RUN_OUTCOMES = Table(
    "run_outcomes",
    {"run_no": "int", "status": "string", "missing_kind": "string"}
    | dict.fromkeys(
        [
            "objects_converted",
            "objects_quarantined",
            "objects_waiting",
            "facts_inserted",
        ],
        "bigint",
    ),
)
_OPEN_RUNS = Table(
    "open_runs", {"transform_run": "int", "objects": "bigint", "facts_before": "bigint"}
)
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


class RunOutcome(NamedTuple):
    """A row of `RUN_OUTCOMES`. The status is `loaded` or `failed`."""

    run_no: int
    status: str
    missing_kind: str | None = None
    objects_converted: int = 0
    objects_quarantined: int = 0
    objects_waiting: int = 0
    facts_inserted: int = 0


class GateTimeout(TimeoutError):
    """Raised when a kind of document misses the deadline. The run's documents remain pending for the next run."""

    def __init__(self, outcome: RunOutcome) -> None:
        super().__init__(
            f"run {outcome.run_no} timed out waiting for documents; missing: {outcome.missing_kind}"
        )
        self.outcome = outcome


def gated_load(
    spark: SparkSession,
    raw: str,
    stage: str,
    mart: str,
    time_limit: timedelta = ARRIVAL_TIMEOUT,
    run_no: int | None = None,
    started_at: datetime | None = None,
    landings: DataFrame | None = None,
) -> RunOutcome:
    """Wait up to `time_limit` for new documents of both kinds, then load all pending ones, or raise `GateTimeout`.

    By default, `run_no` follows the last finished run and `started_at` is now. For documents restored from an archive,
    pass a timezone-aware `started_at` and a `landings` DataFrame with each `object_key` and its `landed_at` in UTC.
    """
    log = transform_log(spark, stage)
    mart_store = TableStore(spark, mart)
    if run_no is None:
        run_no = 1 + max(
            (int(part.partition) for part in log.parts(RUN_OUTCOMES)), default=0
        )
    batch = f"gate-{run_no}"

    def finalize_run(outcome: RunOutcome, discarded_parts: list[Part]) -> None:
        outcome_part = _write_row(log, RUN_OUTCOMES, outcome)._replace(
            partition=str(run_no)
        )
        log.publish(
            [outcome_part, *discarded_parts],
            [*log.parts(_OPEN_RUNS, batch=batch), *discarded_parts],
            f"{batch}.ended",
        )

    if not log.is_published(f"{batch}.opened") and not log.is_published(
        f"{batch}.ended"
    ):
        if log.parts(CLAIMED_OBJECTS):
            finish_load(spark, raw, stage, mart)
        claim_parts, object_count, missing = _wait_for_documents(
            log, raw, (started_at or datetime.now(UTC)) + time_limit, landings
        )
        if missing:
            finalize_run(
                RunOutcome(run_no, "failed", missing, objects_waiting=object_count),
                claim_parts,
            )
        else:
            open_run_part = _write_row(
                log,
                _OPEN_RUNS,
                (get_next_run_no(log), object_count, mart_store.read(FACT).count()),
            )
            log.publish([open_run_part, *claim_parts], batch=f"{batch}.opened")

    if not log.is_published(f"{batch}.ended"):
        transform_run, object_count, initial_fact_count = log.read(
            _OPEN_RUNS, log.parts(_OPEN_RUNS, batch=batch)
        ).first()
        finish_load(spark, raw, stage, mart)
        quarantined_count = (
            log.read(QUARANTINED_DOCUMENTS)
            .filter(F.col("run_no") == transform_run)
            .count()
        )
        inserted_count = mart_store.read(FACT).count() - initial_fact_count
        finalize_run(
            RunOutcome(
                run_no,
                "loaded",
                None,
                object_count - quarantined_count,
                quarantined_count,
                facts_inserted=inserted_count,
            ),
            [],
        )

    outcome = RunOutcome(
        *log.read(RUN_OUTCOMES, log.parts(RUN_OUTCOMES, batch=batch)).first()
    )
    if outcome.missing_kind:
        raise GateTimeout(outcome)
    return outcome


def _wait_for_documents(
    log: TableStore, raw: str, deadline: datetime, landings: DataFrame | None
) -> tuple[list[Part], int, str | None]:
    """Poll until both kinds arrive or the deadline passes. Return the claim parts, object count and missing kind."""
    while True:
        seconds_left = (deadline - datetime.now(UTC)).total_seconds()
        claim_parts = list_new_documents(log, raw)
        pending = log.read(CLAIMED_OBJECTS, claim_parts)
        arrival_micros = F.col("modified")
        if landings is not None:
            pending = pending.join(
                landings.select("object_key", "landed_at"), "object_key", "left"
            )
            arrival_micros = F.coalesce(
                F.unix_micros(
                    F.concat(F.col("landed_at"), F.lit("Z")).cast("timestamp")
                ),
                arrival_micros,
            )
        meets_deadline = F.min(arrival_micros) <= (deadline - _EPOCH) // timedelta(
            microseconds=1
        )
        kind_stats = (
            pending.groupBy(kind_of_document())
            .agg(F.count("*"), meets_deadline)
            .collect()
        )
        missing = missing_kind(
            [kind for kind, _, is_on_time in kind_stats if is_on_time]
        )
        if not missing or seconds_left <= 0:
            return (
                claim_parts,
                sum(object_count for _, object_count, _ in kind_stats),
                missing,
            )
        for part in claim_parts:
            log.files.remove_own(part.folder)
        time.sleep(
            min(POLL_SECONDS, max((deadline - datetime.now(UTC)).total_seconds(), 0))
        )


def _write_row(log: TableStore, table: Table, row: tuple) -> Part:
    values = (
        F.lit(value).cast(sql_type)
        for value, sql_type in zip(row, table.types.values(), strict=True)
    )
    return log.write(
        table, log.spark.range(1, numPartitions=1).select(*values).toDF(*table.columns)
    )
