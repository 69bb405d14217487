"""Tests for the WARC data source and page archives. All records, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import io
import random
import zlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    EqualTo,
    GreaterThan,
    In,
    IsNull,
    Not,
    StringEndsWith,
    StringStartsWith,
)

from tests.llm.support import run_corpus_sql, stored_rows, table, write_corpus
from tests.support import assert_same_rows, collect_sorted_rows
from weeklymart.llm import queries
from weeklymart.llm.archiving import archive_pages, read_pages
from weeklymart.llm.sql import ARCHIVED_PAGES
from weeklymart.llm.warc_format import gzip_member, read_records
from weeklymart.llm.warc_source import WarcSource, read_warc, write_warc

NESTED_WARC_PAYLOAD = b"\r\n\r\nWARC/1.0\r\nContent-Length: 1\r\n\r\nx\r\n\r\n"
GZIPPED_PAYLOAD = gzip.compress(NESTED_WARC_PAYLOAD)
GZIPPED_CHUNK = b"%x\r\n%b\r\n" % (len(GZIPPED_PAYLOAD), GZIPPED_PAYLOAD)


def record(record_type, block, *extra_headers):
    header = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        *extra_headers,
        f"Content-Length: {len(block)}",
        "",
        "",
    ]
    return "\r\n".join(header).encode() + block + b"\r\n\r\n"


def response(uri, status, payload):
    block = f"HTTP/1.1 {status} X\r\nContent-Type: text/html\r\n\r\n".encode() + payload
    return record(
        "response",
        block,
        f"WARC-Target-URI: {uri}",
        "Content-Type: application/http;msgtype=response",
    )


RECORDS = [
    record("warcinfo", b"software: x", "X-Note: folded", "\tline", "X-Note: again"),
    response("http://a.org/", 200, NESTED_WARC_PAYLOAD),
    response("http://b.org/", 404, b""),
]
WARC_ENCODERS = {
    "plain.warc": b"".join,
    "members.warc.gz": lambda records: b"".join(map(gzip.compress, records)),
    "skippable.warc.gz": lambda records: b"".join(map(gzip_member, records)),
    "whole.warc.gz": lambda records: gzip.compress(b"".join(records)),
}


@pytest.fixture
def folder(tmp_path):
    for name, encode in WARC_ENCODERS.items():
        (tmp_path / name).write_bytes(encode(RECORDS))
    (tmp_path / "notes.txt").write_text("not an archive")
    return tmp_path


def make_reader(path, *filters, **options):
    source = WarcSource({"path": str(path), **options})
    reader = source.reader(source.schema())
    assert not reader.pushFilters(list(filters))
    return reader


def values(reader, column):
    return [
        value
        for partition in reader.partitions()
        for batch in reader.read(partition)
        for value in batch[column].to_pylist()
    ]


def test_all_compression_layouts_read_identically_and_result_can_be_reused_and_rewritten(
    spark, folder
):
    records = read_warc(
        spark, str(folder), F.col("record_type") == "response", partition_bytes=1
    )
    assert "Filter " not in records._jdf.queryExecution().executedPlan().toString()
    assert records.filter("http_status = 404").count() == 4
    expected = [("http://a.org/", 200, NESTED_WARC_PAYLOAD)] * 4 + [
        ("http://b.org/", 404, b"")
    ] * 4
    assert (
        collect_sorted_rows(records, "target_uri", "http_status", "payload") == expected
    )

    write_warc(records, str(folder / "copy"), file_bytes=1)
    assert (
        sorted(values(make_reader(folder / "copy"), "payload"))
        == [b""] * 4 + [NESTED_WARC_PAYLOAD] * 4
    )
    assert len(list((folder / "copy").iterdir())) == 8


@pytest.mark.parametrize(
    "condition, statuses",
    [
        (StringStartsWith(("target_uri",), "http://b"), [404]),
        (Not(EqualTo(("target_uri",), "http://b.org/")), [200]),
        (Not(In(("http_status",), (200, None))), []),
        (GreaterThan(("http_status",), 200), [404]),
        (IsNull(("target_uri",)), [None]),
        (EqualTo(("x_note",), "folded line, again"), [None]),
    ],
)
def test_filter_pushdown_follows_sql_null_semantics(folder, condition, statuses):
    assert (
        values(make_reader(folder, condition, extra_headers="X-Note"), "http_status")
        == statuses * 4
    )


def test_reader_prunes_and_bin_packs_files_and_returns_unsupported_filters(folder):
    assert [len(partition.value) for partition in make_reader(folder).partitions()] == [
        4
    ]
    pruned_reader = make_reader(
        folder, StringEndsWith(("file",), ".gz"), partition_bytes="1"
    )
    assert [len(partition.value) for partition in pruned_reader.partitions()] == [
        1,
        1,
        1,
    ]
    assert pruned_reader.pushFilters([IsNull(("payload",))]) == [IsNull(("payload",))]
    offsets = values(make_reader(folder, EqualTo(("file",), "plain.warc")), "offset")
    assert offsets == [0, len(RECORDS[0]), len(RECORDS[0]) + len(RECORDS[1])]


@pytest.mark.parametrize("packing", ["plain.warc", "skippable.warc.gz"])
def test_unused_payload_is_skipped_without_reading(packing):
    class CountingBytesIO(io.BytesIO):
        taken = 0

        def read(self, size=-1):
            self.taken += len(data := super().read(size))
            return data

    content = WARC_ENCODERS[packing](
        [response("u", 200, random.Random(0).randbytes(1_000_000)), *RECORDS]
    )
    stream = CountingBytesIO(content)
    assert (
        len([record.fields for record in read_records(stream, len(content))]) == 4
        and stream.taken < 20_000
    )


@pytest.mark.parametrize("packing", WARC_ENCODERS)
@pytest.mark.parametrize("payloads", ["true", "false"])
def test_truncated_file_raises_unless_skip_damaged_is_set(tmp_path, packing, payloads):
    last_record = response("u", 200, random.Random(0).randbytes(50_000))
    (tmp_path / packing).write_bytes(
        WARC_ENCODERS[packing]([*RECORDS, last_record])[:-1_000]
    )
    with pytest.raises(ValueError, match=f"{packing}: .* cut off"):
        values(make_reader(tmp_path, payloads=payloads), "offset")
    assert len(values(make_reader(tmp_path, skip_damaged="true"), "offset")) == 3


@pytest.mark.parametrize(
    "fields, body, plain, left",
    [
        (
            ["Transfer-Encoding: chunked"],
            b"3;x=y\r\na\r\n\r\n1\r\nb\r\n0\r\n\r\n",
            b"a\r\nb",
            [],
        ),
        (["Content-Encoding: GZIP"], GZIPPED_PAYLOAD, NESTED_WARC_PAYLOAD, []),
        (
            ["Content-Encoding: deflate"],
            zlib.compress(NESTED_WARC_PAYLOAD, wbits=-15),
            NESTED_WARC_PAYLOAD,
            [],
        ),
        (
            ["Content-Encoding: gzip", "Transfer-Encoding: chunked"],
            GZIPPED_CHUNK + b"0\r\n\r\n",
            NESTED_WARC_PAYLOAD,
            [],
        ),
        (
            ["Content-Encoding: gzip", "Transfer-Encoding: chunked"],
            GZIPPED_PAYLOAD,
            NESTED_WARC_PAYLOAD,
            ["chunked"],
        ),
        (["Transfer-Encoding: chunked"], GZIPPED_CHUNK, GZIPPED_CHUNK, ["chunked"]),
        (
            ["Content-Encoding: gzip"],
            GZIPPED_PAYLOAD[:-9],
            GZIPPED_PAYLOAD[:-9],
            ["gzip"],
        ),
        (["Content-Encoding: br"], b"other", b"other", ["br"]),
    ],
    ids=[
        "chunked",
        "gzip",
        "bare deflate",
        "both",
        "unchunked before",
        "cut chunks",
        "cut gzip",
        "unknown",
    ],
)
def test_http_bodies_are_decoded_only_when_decode_bodies_is_set(
    tmp_path, fields, body, plain, left
):
    block = "\r\n".join(["HTTP/1.1 200 OK", *fields, "", ""]).encode() + body
    (tmp_path / "a.warc").write_bytes(
        record("response", block, "Content-Type: application/http")
    )
    assert values(make_reader(tmp_path), "payload") == [body]
    decoding_reader = make_reader(tmp_path, decode_bodies="true")
    assert values(decoding_reader, "payload") == [plain]
    assert [
        value
        for name, value in values(decoding_reader, "http_headers")[0]
        if name.endswith("-encoding")
    ] == left


def test_edge_case_pages_round_trip_through_archive(spark_as_if_large, tmp_path):
    long_page = "é𝔸" * 1_000_000
    nested_warc = NESTED_WARC_PAYLOAD.decode()
    rows = [(n, f"http://x/{n}", nested_warc) for n in (1, 1, 2, 3, 3, None)]
    rows += [
        (4, None, None),
        (5, "http://x/\r\nWARC-Type: y", ""),
        (6, "http://é/", long_page),
        (7, "u", long_page),
    ]
    archive_pages(
        table(spark_as_if_large, "pages", rows), str(tmp_path), min_revisit_bytes=1
    )
    assert collect_sorted_rows(read_pages(spark_as_if_large, str(tmp_path))) == [
        (None, "http://x/None", "response", None, NESTED_WARC_PAYLOAD),
        *((n, f"http://x/{n}", "revisit", 3, NESTED_WARC_PAYLOAD) for n in (1, 1, 2)),
        *[(3, "http://x/3", "response", None, NESTED_WARC_PAYLOAD)] * 2,
        (4, None, "response", None, b""),
        (5, "http://x/%0D%0AWARC-Type: y", "response", None, b""),
        (6, "http://é/", "revisit", 7, long_page.encode()),
        (7, "u", "response", None, long_page.encode()),
    ]
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    digest = base64.b32encode(hashlib.sha1(long_page.encode()).digest())
    assert (
        decompressed.count(long_page.encode()) == 1
        and decompressed.count(b"WARC-Payload-Digest: sha1:" + digest) == 2
    )


@pytest.mark.parametrize("copies", [0, 2])
def test_archived_pages_match_reference_sql_for_sample_and_empty_input(
    spark, sample_tables, tmp_path, copies
):
    html_bodies = [
        None,
        "",
        *(page["html"] for page in stored_rows(sample_tables, "pages")),
    ] * copies
    data_dir = write_corpus(
        tmp_path,
        pages=[(page_id, "u", html) for page_id, html in enumerate(html_bodies)],
    )
    assert_same_rows(
        queries.archived_pages(spark, data_dir),
        run_corpus_sql(data_dir, ARCHIVED_PAGES),
    )
