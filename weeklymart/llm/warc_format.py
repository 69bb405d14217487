"""Parsing and serialization of WARC records (ISO 28500), either uncompressed or as one gzip member per record."""

from __future__ import annotations

import io
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from typing import BinaryIO

COMPRESSION_LEVEL = 3
MAX_INFLATED_BYTES = 256 * 1024 * 1024
_CHUNK_SIZE_PATTERN = re.compile(
    rb"(?:\r?\n)?([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r?\n"
)
_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header whose "sl" extra field holds the member's compressed and uncompressed lengths, so readers can skip it.
_SKIPPABLE_HEADER_PREFIX = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_MEMBER_HEADER_BYTES = len(_SKIPPABLE_HEADER_PREFIX) + 8
_LINE_BREAK_ESCAPES = {ord("\r"): "%0D", ord("\n"): "%0A"}
# Keep the read-ahead small so that reading a record's header decompresses very little of its payload.
_READ_AHEAD = 1_024
_READ_BYTES = 8_192
_SKIP_BYTES = 1 << 20


def serialize_record(fields: Iterable[tuple[str, object]], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields that are None and percent-encoding line breaks in the rest."""
    lines = [
        f"{name}: {value}"
        for name, value in [*fields, ("Content-Length", len(block))]
        if value is not None
    ]
    escaped = (
        line if line.isprintable() else line.translate(_LINE_BREAK_ESCAPES)
        for line in lines
    )
    return b"".join(
        ["\r\n".join(["WARC/1.1", *escaped, "", ""]).encode(), block, b"\r\n\r\n"]
    )


def gzip_member(data: bytes) -> bytes:
    compressed = zlib.compress(data, COMPRESSION_LEVEL, wbits=-zlib.MAX_WBITS)
    lengths = struct.pack("<II", _MEMBER_HEADER_BYTES + len(compressed) + 8, len(data))
    return b"".join(
        [
            _SKIPPABLE_HEADER_PREFIX,
            lengths,
            compressed,
            struct.pack("<II", zlib.crc32(data), len(data)),
        ]
    )


class Record:
    """A WARC record with parsed header `fields`, keyed by lower-case name, and a lazily read content block."""

    def __init__(self, stream: BinaryIO, offset: int) -> None:
        self._stream, self.offset = stream, offset
        self.fields = _parse_header_fields(iter(stream.readline, b""))
        if not self.fields.get("content-length", "").isdecimal():
            raise ValueError(f"the record at {offset} has no valid Content-Length")
        self.length = self.unread = int(self.fields["content-length"])

    def read_http_head(self) -> tuple[str | None, dict[str, str]]:
        """Read the HTTP start line and headers, or return `(None, {})` if the block is not an HTTP message."""
        if not self.unread or not self.fields.get(
            "content-type", ""
        ).lower().startswith("application/http"):
            return None, {}
        return self._line().decode(errors="replace").strip(), _parse_header_fields(
            iter(self._line, b"")
        )

    def read_rest(self) -> bytes:
        data, expected_length, self.unread = (
            self._stream.read(self.unread),
            self.unread,
            0,
        )
        if len(data) < expected_length:
            raise ValueError(f"the record at {self.offset} is cut off")
        return data

    def _line(self) -> bytes:
        line = self._stream.readline(self.unread)
        self.unread -= len(line)
        return line


def read_records(file: BinaryIO, file_size: int) -> Iterator[Record]:
    """Yield the records in a file. Each is readable only until the iterator advances, which skips its unread bytes.

    Skipping is a seek for uncompressed files and members that store their length. Others must be fully decompressed.
    """
    while header := file.read(_MEMBER_HEADER_BYTES):
        offset = file.seek(-len(header), io.SEEK_CUR)
        if not header.startswith(_GZIP_MAGIC):
            if _seek_next_record(file, offset):
                yield (
                    record := Record(file, offset + len(header) - len(header.lstrip()))
                )
                file.seek(record.unread, io.SEEK_CUR)
        else:
            member = io.BufferedReader(_GzipMemberReader(file), _READ_AHEAD)
            while _seek_next_record(member, offset):
                yield (record := Record(member, offset))
                if header.startswith(_SKIPPABLE_HEADER_PREFIX):
                    file.seek(
                        offset
                        + max(int.from_bytes(header[-8:-4], "little"), len(header))
                    )
                    break
                while record.unread and (
                    skipped := member.read(min(record.unread, _SKIP_BYTES))
                ):
                    record.unread -= len(skipped)
        if file.tell() > file_size:
            raise ValueError(f"the record at {offset} is cut off")


def decode_body(body: bytes, headers: dict[str, str]) -> tuple[bytes, dict[str, str]]:
    """Decode a chunked, gzip or deflate HTTP body and return it with updated headers.

    A body that does not match its declared encoding is left unchanged, since some crawlers decode it but keep the
    headers. The same applies to unsupported encodings, truncated bodies and output exceeding `MAX_INFLATED_BYTES`.
    """
    for name in ("transfer-encoding", "content-encoding"):
        if name in headers:
            decoded = body
            for encoding in reversed(headers[name].lower().replace(",", " ").split()):
                if (
                    encoding not in _DECODERS
                    or (decoded := _DECODERS[encoding](decoded)) is None
                ):
                    break
            else:
                other_headers = {
                    field: value for field, value in headers.items() if field != name
                }
                body, headers = decoded, other_headers | {
                    "content-length": str(len(decoded))
                }
    return body, headers


def _decode_chunked(body: bytes) -> bytes | None:
    chunks, position = [], 0
    while size_line := _CHUNK_SIZE_PATTERN.match(body, position):
        if not (size := int(size_line[1], 16)):
            return b"".join(chunks)
        position = size_line.end() + size
        chunks.append(body[size_line.end() : position])
    return None


def _decompress_body(body: bytes) -> bytes | None:
    """Decompress gzip, zlib or raw deflate data, since servers send all three. Return None on failure."""
    for wbits in (zlib.MAX_WBITS | 32, -zlib.MAX_WBITS):
        with suppress(zlib.error):
            decompressed = (decompressor := zlib.decompressobj(wbits)).decompress(
                body, MAX_INFLATED_BYTES
            )
            if decompressor.eof and not decompressor.unused_data.strip():
                return decompressed
    return None


_DECODERS = {
    "identity": bytes,
    "chunked": _decode_chunked,
    "gzip": _decompress_body,
    "x-gzip": _decompress_body,
    "deflate": _decompress_body,
}


def _seek_next_record(stream: BinaryIO, offset: int) -> bool:
    """Advance past the next WARC version line. Return False at the end of the stream."""
    while (line := stream.readline(_READ_AHEAD)).isspace():
        pass
    if line and not line.startswith(b"WARC/"):
        raise ValueError(f"there is no WARC record at {offset}")
    return bool(line)


def _parse_header_fields(lines: Iterable[bytes]) -> dict[str, str]:
    """Parse header fields up to an empty line, unfolding continuation lines and comma-joining repeated fields."""
    fields, name = {}, None
    for line in lines:
        if line in (b"\r\n", b"\n"):
            break
        text = line.decode(errors="replace")
        if text[0] in " \t" and name:
            fields[name] += f" {text.strip()}"
            continue
        name, _, value = text.partition(":")
        name, value = name.strip().lower(), value.strip()
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


class _GzipMemberReader(io.RawIOBase):
    """Decompresses the gzip member at the current file position. At EOF, the file is positioned at the next member."""

    def __init__(self, file: BinaryIO) -> None:
        self.file = file
        self.inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self.inflater.eof:
            compressed = self.inflater.unconsumed_tail or self.file.read(_READ_BYTES)
            data = self.inflater.decompress(compressed, len(buffer))
            if self.inflater.eof:
                self.file.seek(-len(self.inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not data:
                raise ValueError("a gzip member is cut off")
        buffer[: len(data)] = data
        return len(data)
