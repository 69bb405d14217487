"""Run streaming queries that write to stored tables with exactly-once semantics."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from contextlib import suppress
from threading import Thread

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from weeklymart.sources.files import FileSystemClient
from weeklymart.sources.watch import FileArrivalSource

logger = logging.getLogger(__name__)

BatchWriter = Callable[[DataFrame, str], None]


def start_batches(
    stream: DataFrame,
    progress: str,
    store_batch: BatchWriter,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `store_batch(batch_df, batch_name)` per micro-batch, checkpointing to `progress`.

    A batch replayed after a restart has the same rows and name, so publishing under that name is idempotent.
    The query processes the available data and stops, unless `every` sets a trigger interval such as "1 minute".
    """
    checkpoint_fs = FileSystemClient(stream.sparkSession, progress)

    def store_named_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch ids restart with a new checkpoint directory, so include the query id to keep batch names unique.
        query_id = json.loads(
            checkpoint_fs.read_text(f"{checkpoint_fs.root}/metadata")
        )["id"]
        store_batch(batch_df, f"stream-{query_id}-{batch_id:08d}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_fs.root
    )
    return writer.trigger(**trigger).foreachBatch(store_named_batch).start()


def start_watching(
    source: FileArrivalSource,
    start_query: Callable[[], StreamingQuery],
    every: str | None = None,
) -> StreamingQuery:
    """Register existing files with the source and start its query. With `every`, poll for new files while it runs."""
    source.announce()
    query = start_query()

    def poll_for_files(interval_seconds: float) -> None:
        # Query failures are left for the caller that owns the query to handle.
        with suppress(StreamingQueryException):
            while not query.awaitTermination(interval_seconds):
                try:
                    source.announce()
                except Exception:
                    logger.exception(
                        "new files could not be listed; trying again in %s", every
                    )

    if every:
        (interval,) = source.spark.range(1).selectExpr(f"INTERVAL {every}").first()
        Thread(
            target=poll_for_files,
            args=[max(interval.total_seconds(), 0.1)],
            daemon=True,
        ).start()
    return query
