"""Parquet tables with atomic, idempotent commits.

Spark writes every change to a new folder. The change becomes visible once a small commit record (receipt), named after
its batch, lists the folders it adds and retires. Readers never see a failed job's partial output, and a restarted job
can skip committed batches. Nothing is overwritten; `retired_folders` lists what a retention policy may delete.

Commit records are periodically compacted into a snapshot and later archived, so readers load only a few of them.

Concurrent appends are safe, but only one job at a time may merge into or replace a table.
"""

from __future__ import annotations

import json
import logging
from collections import Counter
from collections.abc import Iterable, Sequence
from typing import NamedTuple
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weeklymart.schemas import Table
from weeklymart.sources.files import FileSystemClient

logger = logging.getLogger(__name__)

RECEIPTS = "_receipts"
FILED_RECEIPTS = "_filed_receipts"
COMMITS_PER_SNAPSHOT = 50


class Part(NamedTuple):
    """One data folder of a table. `partition` is its partition value, if the write was partitioned."""

    table: str
    folder: str
    token: str
    partition: str | None = None

    @classmethod
    def of(cls, table: str, folder: str, partition: str | None = None) -> Part:
        return cls(table, folder, uuid4().hex, partition)


class _CommitRecord(NamedTuple):
    added: list[Part]
    retired: list[str]


class _Snapshot(NamedTuple):
    """The active parts, keyed by the batch that added them, and the commit log files this snapshot covers."""

    number: int
    parts: dict[str, list[Part]]
    covered: list[str]


class TableStore:
    """The tables stored at one location. A batch name may have dot-separated step suffixes, as in `run-3.dates`."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.files = FileSystemClient(spark, location)
        self.location = self.files.root
        self._seen: dict[str, _CommitRecord] = {}
        self._snapshot = _Snapshot(0, {}, [])

    def exists(self) -> bool:
        """Return whether anything has been committed at this location."""
        return self.files.exists(f"{self.location}/{RECEIPTS}")

    def batches(self) -> set[str]:
        """Return the names of all committed batches and steps, including archived ones."""
        names = (
            name for folder in self._log_paths("") for name in self.files.names(folder)
        )
        return {name.removesuffix(".json") for name in names if name.endswith(".json")}

    def is_published(self, batch: str) -> bool:
        return any(map(self.files.exists, self._log_paths(f"{batch}.json")))

    def parts(self, *tables: Table, batch: str | None = None) -> list[Part]:
        """Return the tables' active parts, optionally only those added by `batch` and its steps."""
        table_names = {table.name for table in tables}
        return [
            part
            for name, parts in sorted(self._current(*self._log()).items())
            if batch is None or f"{name}.".startswith(f"{batch}.")
            for part in parts
            if part.table in table_names
        ]

    def retired_parts(self) -> list[Part]:
        """Return unreferenced parts whose folders still exist under this location. Reads every commit record."""
        commits = [self._read_receipt(f"{batch}.json") for batch in self.batches()]
        in_use = {
            part.folder
            for parts in self._current(*self._log()).values()
            for part in parts
        }
        unused = {
            part.folder: part
            for commit in commits
            for part in commit.added
            if part.folder not in in_use
        }
        managed_parts = (
            part
            for part in unused.values()
            if part.folder.startswith(f"{self.location}/")
        )
        return sorted(part for part in managed_parts if self.files.exists(part.folder))

    def retired_folders(self) -> list[str]:
        return sorted(part.folder for part in self.retired_parts())

    def remove_own_retired(self) -> Counter[str]:
        """Delete the retired folders written by this run, and return the bytes freed per table."""
        freed_bytes = Counter()
        for part in self.retired_parts():
            if self.files.is_own(part.folder):
                freed_bytes[part.table] += self.files.usage(part.folder)[1]
                self.files.remove_own(part.folder)
        return freed_bytes

    def read(self, table: Table, parts: Iterable[Part] | None = None) -> DataFrame:
        """Read the table's current state, or only its rows in `parts`. Later commits do not affect the DataFrame."""
        selected_parts = self.parts(table) if parts is None else parts
        return read_folders(
            self.spark,
            table,
            [part.folder for part in selected_parts if part.table == table.name],
        )

    def new_folder(self, name: str) -> str:
        return self.files.new_folder(f"{name}/")

    def write(self, table: Table, df: DataFrame) -> Part:
        """Write rows for a table without committing them."""
        folder = self.new_folder(table.name)
        df.select(*table.columns).write.parquet(folder)
        return Part.of(table.name, folder)

    def write_if_any(self, table: Table, df: DataFrame) -> list[Part]:
        """Like `write`, but return no parts for an empty DataFrame."""
        return self.write_partitions(table, df, part=F.lit("all"))

    def write_partitions(
        self,
        table: Table,
        df: DataFrame,
        sort_cols: Sequence[str] = (),
        **partition: Column,
    ) -> list[Part]:
        """Write one uncommitted part per value of a single named partition expression, such as `run=F.col("run_no")`.

        If `sort_cols` is given, each file is sorted so that filters on those columns can skip most of its data.
        """
        folder = self.new_folder(table.name)
        df = df.withColumns(partition).select(*table.columns, *partition)
        (
            df.sortWithinPartitions(*partition, *sort_cols) if sort_cols else df
        ).write.partitionBy(*partition).parquet(folder)
        return self.partitions_in(table.name, folder)

    def write_split(
        self, df: DataFrame, table_name: Column, **partition: Column
    ) -> list[Part]:
        """Route each row to the table given by the `table_name` expression in a single write, without committing."""
        folder = self.new_folder("split")
        df.withColumns({"to": table_name, **partition}).write.partitionBy(
            "to", *partition
        ).parquet(folder)
        table_folders = self._subfolders(folder).items()
        if partition:
            return [
                part
                for name, subfolder in table_folders
                for part in self.partitions_in(name, subfolder)
            ]
        return [Part.of(name, subfolder) for name, subfolder in table_folders]

    def partitions_in(self, table_name: str, folder: str) -> list[Part]:
        """Return the subfolders of a partitioned write as parts of a table."""
        return [
            Part.of(table_name, subfolder, value)
            for value, subfolder in self._subfolders(folder).items()
        ]

    def publish(
        self,
        added: Iterable[Part] = (),
        retired: Iterable[Part] = (),
        batch: str | None = None,
    ) -> str:
        """Atomically commit a change to any number of tables, unless already committed, and return the batch name.

        A part that is both added and retired never becomes visible; it is only recorded for `retired_folders`.
        """
        batch = batch or uuid4().hex
        if not self.is_published(batch):
            serialized = self._recorded(added)
            commit = {"added": serialized, "retired": [part.token for part in retired]}
            self.files.write_text(
                self._log_paths(f"{batch}.json")[0], json.dumps(commit, indent=1)
            )
            logger.info(
                "published %s in %s: %s",
                batch,
                self.location,
                sorted({part["table"] for part in serialized}),
            )
            self._sum_up()
        return batch

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Create or replace a table, and return it as stored."""
        old_parts = self.parts(table)
        new_part = self.write(table, df)
        self.publish([new_part], old_parts)
        return self.read(table, [new_part])

    def _log(self) -> tuple[_Snapshot, list[str]]:
        """Return the latest snapshot and the file names of all unarchived commit records and snapshots."""
        log_files = [
            name
            for name in self.files.names(f"{self.location}/{RECEIPTS}")
            if not name.endswith(".draft")
        ]
        snapshot = self._snapshot
        version = max(
            (
                int(name.removesuffix(".snapshot"))
                for name in log_files
                if name.endswith(".snapshot")
            ),
            default=0,
        )
        if version != snapshot.number:
            payload = (
                self._read_json(f"{version}.snapshot")
                if version
                else {"parts": {}, "covered": []}
            )
            parts = {
                batch: self._restored(records)
                for batch, records in payload["parts"].items()
            }
            snapshot = self._snapshot = _Snapshot(version, parts, payload["covered"])
        return snapshot, log_files

    def _current(
        self, snapshot: _Snapshot, log_files: list[str]
    ) -> dict[str, list[Part]]:
        recent_files = (
            name
            for name in log_files
            if name.endswith(".json") and name not in snapshot.covered
        )
        commits = self._seen = {
            name: self._seen.get(name) or self._read_receipt(name)
            for name in recent_files
        }
        retired = {token for commit in commits.values() for token in commit.retired}
        added = snapshot.parts | {
            name.removesuffix(".json"): commit.added for name, commit in commits.items()
        }
        active = {
            batch: [part for part in parts if part.token not in retired]
            for batch, parts in added.items()
        }
        return {batch: parts for batch, parts in active.items() if parts}

    def _sum_up(self) -> None:
        """Compact the commit log into a snapshot if one is due, and archive the files covered by the previous one.

        Archiving lags one snapshot behind, so if two jobs write a snapshot concurrently, either can safely be kept.
        """
        snapshot, log_files = self._log()
        if len(set(log_files) - set(snapshot.covered)) <= COMMITS_PER_SNAPSHOT:
            return
        serialized = {
            batch: self._recorded(parts)
            for batch, parts in self._current(snapshot, log_files).items()
        }
        try:
            path = self._log_paths(f"{snapshot.number + 1}.snapshot")[0]
            self.files.write_text(
                path, json.dumps({"parts": serialized, "covered": log_files})
            )
            self.files.make_folder(f"{self.location}/{FILED_RECEIPTS}")
            for name in set(log_files) & set(snapshot.covered):
                self.files.rename(*self._log_paths(name))
        except (OSError, Py4JJavaError):
            logger.warning(
                "another job may be summing up %s; leaving that to it",
                self.location,
                exc_info=True,
            )

    def _log_paths(self, name: str) -> tuple[str, str]:
        return (
            f"{self.location}/{RECEIPTS}/{name}",
            f"{self.location}/{FILED_RECEIPTS}/{name}",
        )

    def _read_json(self, name: str) -> dict:
        active_path, archive_path = self._log_paths(name)
        return json.loads(
            self.files.read_text(
                active_path if self.files.exists(active_path) else archive_path
            )
        )

    def _read_receipt(self, name: str) -> _CommitRecord:
        commit = self._read_json(name)
        return _CommitRecord(self._restored(commit["added"]), commit["retired"])

    def _recorded(self, parts: Iterable[Part]) -> list[dict]:
        """Serialize parts, using relative paths for folders inside the store so that it can be copied or moved."""
        return [
            part._replace(
                folder=part.folder.removeprefix(f"{self.location}/")
            )._asdict()
            for part in parts
        ]

    def _restored(self, records: Iterable[dict]) -> list[Part]:
        return [
            Part(**fields | {"folder": self._qualified(fields["folder"])})
            for fields in records
        ]

    def _qualified(self, folder: str) -> str:
        return folder if ":" in folder else f"{self.location}/{folder}"

    def _subfolders(self, folder: str) -> dict[str, str]:
        return {
            name.partition("=")[2]: f"{folder}/{name}"
            for name in self.files.names(folder)
            if "=" in name
        }


def read_folders(
    spark: SparkSession, table: Table, folders: Sequence[str]
) -> DataFrame:
    """Read Parquet folders with the table's schema, or return an empty DataFrame if no folders are given."""
    if folders:
        return spark.read.schema(table.ddl).parquet(*folders)
    null_exprs = (
        f"CAST(NULL AS {sql_type}) AS {column}"
        for column, sql_type in table.types.items()
    )
    return spark.range(1).selectExpr(*null_exprs).filter("false")
