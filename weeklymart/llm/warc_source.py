"""A Python data source that provides the `warc` format for `spark.read` and `DataFrame.write`.

The reader packs the `.warc` and `.warc.gz` files under a directory into partitions. Filters on `file` prune files,
filters on header columns are evaluated before a record's content block is read, and filters on HTTP columns are
evaluated before its payload is read. Reader options:

    payloads         "false" leaves `payload` null and skips payload decoding
    decode_bodies    "true" decodes HTTP chunking and compression; `http_headers` then lists only remaining encodings
    extra_headers    comma-separated names of additional header fields to expose as columns: WARC-Page-ID becomes
                     `warc_page_id`
    partition_bytes  maximum combined size of files packed into one partition; a file is never split
    skip_damaged     "true" skips the rest of a file at its first corrupt record instead of failing

The writer appends `.warc.gz` files of about `file_bytes` to a directory. It accepts the reader's columns, of which
`record_type`, `record_id` and `date` are required. Files get their final names only after all tasks have succeeded.
"""

from __future__ import annotations

import operator
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from weeklymart.llm.tasks import Batches
from weeklymart.llm.warc_format import (
    Record,
    decode_body,
    gzip_member,
    read_records,
    serialize_record,
)
from weeklymart.sources.bucket import Bucket
from weeklymart.sources.files import FileSystemClient

PARTITION_BYTES = 128 * 1024 * 1024
FILE_BYTES = 128 * 1024 * 1024
BATCH_BYTES = 4 * 1024 * 1024
BATCH_ROWS = 4_096
SLICE_ROWS = 256
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
_HEADER_MAP_TYPE = pa.map_(pa.string(), pa.string())
_HTTP_COLUMNS = {
    "http_line": pa.string(),
    "http_status": pa.int32(),
    "http_content_type": pa.string(),
}
_STATUS_LINE_PATTERN = re.compile(r"HTTP/\S+\s+(\d{3})\b")
_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
    ds.In: lambda value, in_values: value in in_values
    or (None if None in in_values else False),
}


def register_warc(spark: SparkSession) -> None:
    """Register the `warc` format with the session and enable filter pushdown for Python data sources.

    Spark 4.1 retains the last pushed filters on the loaded DataFrame, so reload it for each query, or use
    `read_warc`.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def read_warc(
    spark: SparkSession, directory: str, where: Column | None = None, **options: object
) -> DataFrame:
    """Read the WARC records under `directory`, pushing down the `where` filter. The result is safe to reuse."""
    register_warc(spark)
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    reader = (
        spark.read.format("warc")
        .option("partition_bytes", max_partition_bytes)
        .options(**options)
    )
    records = reader.load(FileSystemClient(spark, directory).root)
    # The generator blocks pushdown of downstream filters, so every query on the result pushes the same ones.
    return (records if where is None else records.where(where)).select(
        F.inline(F.array(F.struct("*")))
    )


def write_warc(
    records: DataFrame, directory: str, file_bytes: int = FILE_BYTES
) -> None:
    """Append the records to `directory` as `.warc.gz` files."""
    register_warc(records.sparkSession)
    fs = FileSystemClient(records.sparkSession, directory)
    fs.make_folder(fs.root)
    records.write.format("warc").mode("append").option("file_bytes", file_bytes).save(
        fs.root
    )


class WarcSource(ds.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        headers = dict.fromkeys(_header_columns(self.options), pa.string())
        columns = {
            "file": pa.string(),
            "offset": pa.int64(),
            **headers,
            "content_length": pa.int64(),
        }
        columns |= {
            "headers": _HEADER_MAP_TYPE,
            **_HTTP_COLUMNS,
            "http_headers": _HEADER_MAP_TYPE,
            "payload": pa.binary(),
        }
        return from_arrow_schema(pa.schema(columns))

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever added to: use mode('append')")
        if missing := {"record_type", "record_id", "date"} - set(schema.names):
            raise ValueError(f"WARC records need the columns {sorted(missing)}")
        return WarcWriter(self.options)


class WarcReader(ds.DataSourceReader):
    def __init__(self, options: dict[str, str], schema: StructType) -> None:
        self.root = _get_root_uri(options)
        self.schema = to_arrow_schema(schema)
        self.headers = {
            column: name.lower() for column, name in _header_columns(options).items()
        }
        self.payloads = (
            options.get("payloads", "true").lower() == "true"
            and "payload" in schema.names
        )
        self.decode_bodies = options.get("decode_bodies", "false").lower() == "true"
        self.skip_damaged = options.get("skip_damaged", "false").lower() == "true"
        self.partition_bytes = int(options.get("partition_bytes", PARTITION_BYTES))
        self.on_file = []
        self.on_header = []
        self.on_http = []

    def pushFilters(self, filters: list[ds.Filter]) -> Iterable[ds.Filter]:
        filters_by_column = dict.fromkeys(
            [*self.headers, "offset", "content_length"], self.on_header
        )
        filters_by_column |= {"file": self.on_file} | dict.fromkeys(
            _HTTP_COLUMNS, self.on_http
        )
        unsupported_filters = []
        for predicate in filters:
            filters_by_column.get(
                _get_filter_column(predicate), unsupported_filters
            ).append(predicate)
        return unsupported_filters

    def partitions(self) -> list[ds.InputPartition]:
        groups, group_bytes = [[]], 0
        for key, size, *_ in sorted(Bucket(self.root).files("")):
            if key.endswith((".warc", ".warc.gz")) and _matches_filters(
                {"file": key}, self.on_file
            ):
                if group_bytes and group_bytes + size > self.partition_bytes:
                    groups.append([])
                    group_bytes = 0
                groups[-1].append((key, size))
                group_bytes += size
        return [ds.InputPartition(group) for group in groups]

    def read(self, partition: ds.InputPartition) -> Batches:
        rows, buffered_bytes = [], 0
        for row in self._rows(partition.value):
            rows.append(row)
            buffered_bytes += len(row["payload"] or b"")
            if buffered_bytes >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _rows(self, files: list[tuple[str, int]]) -> Iterator[dict[str, Any]]:
        bucket = Bucket(self.root)
        for key, size in files:
            with bucket.open(key) as file:
                try:
                    yield from filter(
                        None,
                        (self._row(key, record) for record in read_records(file, size)),
                    )
                except (ValueError, zlib.error) as error:
                    if not self.skip_damaged:
                        raise ValueError(f"{key}: {error}") from error

    def _row(self, key: str, record: Record) -> dict[str, Any] | None:
        row = {column: record.fields.get(name) for column, name in self.headers.items()}
        row |= {
            "file": key,
            "offset": record.offset,
            "content_length": record.length,
            "headers": record.fields,
        }
        if not _matches_filters(row, self.on_header):
            return None
        start_line, http_headers = record.read_http_head()
        status = _STATUS_LINE_PATTERN.match(start_line or "")
        row |= {
            "http_line": start_line,
            "http_status": status and int(status[1]),
            "http_headers": http_headers,
        }
        row["http_content_type"] = http_headers.get("content-type")
        if not _matches_filters(row, self.on_http):
            return None
        row["payload"] = record.read_rest() if self.payloads else None
        if self.decode_bodies and row["payload"]:
            row["payload"], row["http_headers"] = decode_body(
                row["payload"], http_headers
            )
        return row


@dataclass
class _WarcCommitMessage(ds.WriterCommitMessage):
    keys: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    def __init__(self, options: dict[str, str]) -> None:
        self.root = _get_root_uri(options)
        self.file_bytes = int(options.get("file_bytes", FILE_BYTES))

    def write(self, batches: Batches) -> _WarcCommitMessage:
        bucket = Bucket(self.root)
        commit_message = _WarcCommitMessage([])
        slices = (
            batch.slice(start, SLICE_ROWS)
            for batch in batches
            for start in range(0, len(batch), SLICE_ROWS)
        )
        members = (
            gzip_member(_row_to_record(row))
            for rows in slices
            for row in rows.to_pylist()
        )
        for first_member in members:
            commit_message.keys.append(f".{uuid4().hex}.draft")
            with bucket.create(commit_message.keys[-1]) as file:
                for member in chain([first_member], members):
                    file.write(member)
                    if file.tell() >= self.file_bytes:
                        break
        return commit_message

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        """Rename the temporary files from each task's accepted attempt to their final names."""
        bucket, job_id = Bucket(self.root), uuid4().hex
        temp_keys = [key for message in messages for key in message.keys]
        bucket.each(
            bucket.rename,
            temp_keys,
            [f"{job_id}-{index:06d}.warc.gz" for index in range(len(temp_keys))],
        )


def _get_root_uri(options: dict[str, str]) -> str:
    path = options["path"].rstrip("/")
    return re.sub("^(file:)?/+", "file:/", path)


def _header_columns(options: dict[str, str]) -> dict[str, str]:
    extra_headers = options.get("extra_headers", "").replace(",", " ").split()
    return HEADER_COLUMNS | {
        name.lower().replace("-", "_"): name for name in extra_headers
    }


def _row_to_record(row: dict[str, Any]) -> bytes:
    fields = [
        (name, row[column]) for column, name in HEADER_COLUMNS.items() if column in row
    ]
    reserved_names = {"content-length", *(name.lower() for name, _ in fields)}
    fields += [
        (name, value)
        for name, value in row.get("headers") or ()
        if name.lower() not in reserved_names
    ]
    head = [
        row.get("http_line"),
        *(f"{name}: {value}" for name, value in row.get("http_headers") or ()),
        "",
        "",
    ]
    return serialize_record(
        fields,
        ("\r\n".join(head).encode() if head[0] else b"") + (row.get("payload") or b""),
    )


def _get_filter_column(predicate: ds.Filter) -> str | None:
    """Return the column a filter references, or None if the filter type is unsupported."""
    if isinstance(predicate, ds.Not):
        return _get_filter_column(predicate.child)
    is_supported = isinstance(
        predicate, (ds.IsNull, ds.IsNotNull, ds.EqualNullSafe, *_COMPARISONS)
    )
    return ".".join(predicate.attribute) if is_supported else None


def _matches_filters(row: dict[str, Any], filters: list[ds.Filter]) -> bool:
    return all(_evaluate_filter(row, predicate) for predicate in filters)


def _evaluate_filter(row: dict[str, Any], predicate: ds.Filter) -> bool | None:
    """Evaluate a filter against a row using SQL three-valued logic, returning None for unknown."""
    if isinstance(predicate, ds.Not):
        child_result = _evaluate_filter(row, predicate.child)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, (ds.IsNull, ds.IsNotNull)):
        return (value is None) == isinstance(predicate, ds.IsNull)
    if isinstance(predicate, ds.EqualNullSafe):
        return value == predicate.value
    return (
        None if value is None else _COMPARISONS[type(predicate)](value, predicate.value)
    )
