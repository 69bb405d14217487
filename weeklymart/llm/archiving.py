"""Archive web pages as WARC files, deduplicating payloads with revisit records."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weeklymart.llm.tasks import to_utf8
from weeklymart.llm.warc_source import read_warc, write_warc
from weeklymart.operators.frames import evaluate_once
from weeklymart.operators.joins import join_lookup
from weeklymart.sources.scratch import interim_table, materialize

PAGE_ID_FIELD = "WARC-Page-ID"
PLACEHOLDER_URL = "about:blank"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Append one WARC record per row of `pages` (`page_id`, `url`, `html`) to the directory at `path`.

    The payload is the UTF-8 encoded HTML. Among pages sharing a payload of at least `min_revisit_bytes`, the one with
    the highest ID is written as a response and the rest as revisits. Duplicates are detected by aggregating digests,
    so no task has to collect a whole duplicate group.

    Null HTML becomes an empty payload, and large payloads are not truncated. A null URL is written as
    `PLACEHOLDER_URL`, and line breaks in URLs are percent-encoded. A page with a null ID is always a response and is
    never referenced by a revisit. Duplicate rows produce duplicate records, so all rows tied for the highest ID are
    responses. Other columns are ignored, and empty input writes no files.
    """
    payloads = pages.select("page_id", "url", to_utf8("html").alias("payload"))
    payloads = evaluate_once(payloads, "sha1", F.sha1("payload"))
    eligible = payloads.filter(F.length("payload") >= min_revisit_bytes).select(
        "page_id", "sha1"
    )
    with interim_table(eligible, "digests") as digests:
        originals = digests.groupBy("sha1").agg(
            F.max("page_id").alias("original"), F.min("page_id").alias("least")
        )
        duplicate_groups = originals.filter(F.col("least") < F.col("original")).drop(
            "least"
        )
        duplicates = (
            join_lookup(digests, duplicate_groups, ["sha1"])
            .filter(F.col("page_id") < F.col("original"))
            .distinct()
        )
        with interim_table(duplicates, "revisits") as revisits:
            annotated_pages = join_lookup(
                payloads, revisits, ["page_id", "sha1"], "left"
            )
            write_warc(
                _records(annotated_pages, captured_at or datetime.now(UTC)), path
            )


def read_pages(
    spark: SparkSession, path: str, transform: Callable[[Column], Column] | None = None
) -> DataFrame:
    """Read the response and revisit records under `path`, resolving each revisit to its response's content.

    Returns `page_id`, `url`, `record_type`, `refers_to` (a page ID) and `content`. The content is the full payload, or
    the result of `transform`, which is applied before the join to revisits. It is null for a revisit whose response is
    not in the directory. Payloads are read once, with HTTP chunking and compression decoded.
    """
    page_id = F.col("warc_page_id").try_cast("long").alias("page_id")
    common_columns = [
        page_id,
        F.nullif("target_uri", F.lit(PLACEHOLDER_URL)).alias("url"),
        "record_type",
    ]

    def read_records(record_type: str, include_payloads: bool) -> DataFrame:
        predicate = F.col("record_type") == record_type
        return read_warc(
            spark,
            path,
            predicate,
            payloads=include_payloads,
            decode_bodies=True,
            extra_headers=PAGE_ID_FIELD,
        )

    content = (transform(F.col("payload")) if transform else F.col("payload")).alias(
        "content"
    )
    responses = materialize(
        read_records("response", True).select(*common_columns, "record_id", content),
        "responses",
    )
    revisits = materialize(
        read_records("revisit", False).select(
            *common_columns, F.col("refers_to").alias("record_id")
        ),
        "revisits",
    )
    referenced_responses = responses.join(
        revisits.select("record_id").distinct(), "record_id", "semi"
    )
    originals = referenced_responses.select(
        "record_id", F.col("page_id").alias("refers_to"), "content"
    )
    resolved = join_lookup(
        revisits, originals.dropDuplicates(["record_id"]), ["record_id"], "left"
    )
    all_records = resolved.unionByName(responses, allowMissingColumns=True)
    return all_records.select("page_id", "url", "record_type", "refers_to", "content")


def base32(sha1: Column) -> Column:
    """Convert a hexadecimal SHA-1 digest to RFC 4648 Base32, the encoding used in WARC digest headers."""

    def to_base32hex(digest: Column) -> Column:
        return F.concat(
            *(
                F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0")
                for start in (1, 11, 21, 31)
            )
        )

    base32hex = F.transform(F.array(sha1), to_base32hex)[0]
    return F.translate(
        base32hex,
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _record_id(id_column: str) -> Column:
    """Build a name-based UUID, so that a revisit can derive its response's record ID without a lookup."""
    digest = F.md5(
        F.concat_ws(
            " ", id_column, "sha1", F.when(F.col(id_column).isNull(), F.col("url"))
        )
    )
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    def to_string_map(values: dict[str, object]) -> Column:
        return F.create_map(
            *(F.lit(part).cast("string") for field in values.items() for part in field)
        )

    is_revisit = F.col("original").isNotNull()
    headers = {
        PAGE_ID_FIELD: F.col("page_id"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.length("payload"),
    }
    return pages.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id").alias("record_id"),
        F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        F.coalesce("url", F.lit(PLACEHOLDER_URL)).alias("target_uri"),
        F.when(is_revisit, _record_id("original")).alias("refers_to"),
        F.concat(F.lit("sha1:"), base32(F.col("sha1"))).alias("payload_digest"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        to_string_map(headers).alias("headers"),
        F.lit("HTTP/1.1 200 OK").alias("http_line"),
        to_string_map(http_headers).alias("http_headers"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )
