"""Store a corpus as one stream of token ids, Huffman-coded by corpus-wide frequency and split into binary files.

A directory contains `tokens-<offset of first id>.huf` files, whose names sort in stream order, and a `manifest.json`
with the code length of every id. The manifest is written last as a commit marker; without it the output is incomplete.
Documents never span files. All numbers are little-endian:

    header       "HUF1", offset of the first id (8 bytes), document count, ids per block, block count (4 bytes each)
    documents    doc_id (8 bytes), null flag (1), token count (4)
    checkpoints  bit offset of each block (8 bytes)
    bits         Huffman codes of all ids
    checksum     CRC-32 of all of the above (4 bytes)
"""

from __future__ import annotations

import json
import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weeklymart.llm.huffman import Decoder, Encoder, code_lengths
from weeklymart.llm.tasks import (
    BATCH_BYTES,
    Batches,
    limit_arrow_batch_size,
    broadcast_value,
    slice_text_batches,
    to_utf8,
)
from weeklymart.llm.tokenizing import TextEncoder
from weeklymart.session import default_settings
from weeklymart.sources.bucket import Bucket
from weeklymart.sources.files import FileSystemClient
from weeklymart.sources.scratch import interim_table

MANIFEST = "manifest.json"
_MAGIC = b"HUF1"
_HEADER = "<4sqIII"
_HEADER_BYTES = struct.calcsize(_HEADER)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<u4")])
_IDS_PER_BATCH = 1 << 20
# Token ids compress poorly without entropy coding.
_SPARK_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    encoder: TextEncoder,
    max_code_bits: int = 20,
    block_ids: int = 256,
    file_ids: int = 1 << 22,
) -> None:
    """Write the token ids of every `text`, in ascending `doc_id` order, to a new or empty directory.

    Texts are shuffled once and tokenized once. Each file contains up to about `file_ids` ids, and each task buffers
    one file at a time. Task retries are idempotent.

    A null or empty text produces only the end id, and long texts are not truncated or split. Null doc ids sort first.
    Rows with duplicate ids are all written, ordered by text hash. Other columns are ignored, and empty input produces
    an empty stream.
    """
    limit_arrow_batch_size(spark := documents.sparkSession)
    fs = FileSystemClient(spark, output_dir)
    if fs.names(fs.root):
        raise FileExistsError(f"{fs.root} is not empty")

    with default_settings(spark, _SPARK_CONF), interim_table(
        _tokenize(documents, encoder), "ids"
    ) as tokens_df:
        lengths = code_lengths(_count_token_ids(tokens_df, encoder), max_code_bits)
        # Collects only one row per range partition.
        shard_sizes = sorted(
            tokens_df.groupBy("shard").agg(F.sum("n_tokens")).collect()
        )
        shard_offsets = dict(
            zip(
                (shard for shard, _ in shard_sizes),
                accumulate((size for _, size in shard_sizes), initial=0),
            )
        )
        write_partition = partial(
            _write_files,
            fs.root,
            shard_offsets,
            Encoder(lengths),
            encoder.id_type,
            block_ids,
            file_ids,
        )
        num_files = (
            tokens_df.mapInArrow(write_partition, "files long")
            .agg(F.sum("files"))
            .first()[0]
        )

    manifest = {
        "files": num_files or 0,
        "ids": sum(size for _, size in shard_sizes),
        "code_lengths": lengths.tolist(),
    }
    fs.write_text(f"{fs.root}/{MANIFEST}", json.dumps(manifest))


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (stream offset), `n_tokens` and `ids` (little-endian uint32).

    Fails if the manifest is missing, or if a token file is missing or corrupt.
    """
    fs = FileSystemClient(spark, input_dir)
    if not fs.exists(f"{fs.root}/{MANIFEST}"):
        raise FileNotFoundError(
            f"{fs.root} has no {MANIFEST}: it was not written to the end"
        )
    manifest = json.loads(fs.read_text(f"{fs.root}/{MANIFEST}"))
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "tokens-*.huf")
        .load(fs.root)
    )
    if (num_files := files_df.count()) != manifest["files"]:
        raise FileNotFoundError(
            f"{fs.root} has {num_files} token files instead of {manifest['files']}"
        )
    broadcast_decoder = broadcast_value(
        spark, Decoder(np.array(manifest["code_lengths"], np.uint8))
    )

    def decode_partition(batches: Batches) -> Batches:
        for content in chain.from_iterable(batch["content"] for batch in batches):
            yield from TokenFile(
                content.as_buffer(), broadcast_decoder.value
            ).documents()

    return files_df.select("content").mapInArrow(
        decode_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random-access reader for a token file that decodes only the blocks covering the requested range."""

    def __init__(self, content: bytes | pa.Buffer, decoder: Decoder) -> None:
        content = memoryview(content).cast("B")
        if content[:4] != _MAGIC or zlib.crc32(content[:-4]) != int.from_bytes(
            content[-4:], "little"
        ):
            raise ValueError("not a token file, or a damaged one")
        _, self.start, num_documents, self.block_ids, num_blocks = struct.unpack_from(
            _HEADER, content
        )
        self.index = np.frombuffer(
            content, _DOCUMENT_DTYPE, num_documents, _HEADER_BYTES
        )
        self.checkpoints = np.frombuffer(
            content, "<i8", num_blocks, _HEADER_BYTES + self.index.nbytes
        )
        self.bits = content[
            _HEADER_BYTES + self.index.nbytes + self.checkpoints.nbytes : -4
        ]
        self.decoder = decoder

    def ids(self, start: int, end: int) -> np.ndarray:
        """Decode the token ids in [`start`, `end`), with offsets relative to this file."""
        start_block = start // self.block_ids
        end_block = -(-end // self.block_ids)
        start_byte = self.checkpoints[start_block] // 8
        bits = self.bits[
            start_byte : (
                self.checkpoints[end_block] // 8 + 1
                if end_block < len(self.checkpoints)
                else None
            )
        ]
        blocks = self.decoder.decode(
            bits,
            self.checkpoints[start_block:end_block] - 8 * start_byte,
            self.block_ids,
        )
        return blocks.ravel()[
            start - start_block * self.block_ids : end - start_block * self.block_ids
        ]

    def documents(self) -> Batches:
        """Yield this file's documents as record batches with the `read_token_files` schema."""
        bounds = np.append(0, np.cumsum(self.index["n_tokens"], dtype=np.int64))
        for start_row, end_row in _run_bounds(bounds[:-1] // _IDS_PER_BATCH):
            index = self.index[start_row:end_row]
            batch_bounds = bounds[start_row : end_row + 1]
            offsets = (4 * (batch_bounds - batch_bounds[0])).astype(np.int32)
            ids = self.ids(batch_bounds[0], batch_bounds[-1]).astype("<u4", copy=False)
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        index["doc_id"].copy(), mask=index["is_null"].copy()
                    ),
                    "start": self.start + batch_bounds[:-1],
                    "n_tokens": np.diff(batch_bounds),
                    "ids": pa.Array.from_buffers(
                        pa.binary(),
                        len(index),
                        [None, *map(pa.py_buffer, (offsets, ids))],
                    ),
                }
            )


def _tokenize(documents: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Return each document's token ids, range partition id (`shard`) and token offset within that partition."""
    broadcast_encoder = broadcast_value(documents.sparkSession, encoder)
    id_bytes = np.dtype(encoder.id_type).itemsize

    def tokenize_partition(batches: Batches) -> Batches:
        shard, offset = TaskContext.get().partitionId(), 0
        for batch in slice_text_batches(batches, BATCH_BYTES):
            ids = broadcast_encoder.value.encode(batch["text"])
            bounds = np.cumsum(
                np.append(offset, pc.binary_length(ids).to_numpy() // id_bytes),
                dtype=np.int64,
            )
            position_columns = {
                "shard": np.full(len(ids), shard),
                "offset": bounds[:-1],
                "n_tokens": np.diff(bounds),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **position_columns, "ids": ids}
            )
            offset = bounds[-1]
        # Python workers are reused, so release this memory for other jobs' tasks.
        pa.default_memory_pool().release_unused()

    # The input partition id breaks ties between identical rows, so they can be spread across range partitions.
    tiebreakers = {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    texts_df = documents.select(
        F.col("doc_id").cast("long"), to_utf8("text").alias("text")
    ).withColumns(tiebreakers)
    sorted_df = (
        texts_df.repartitionByRange("doc_id", *tiebreakers)
        .sortWithinPartitions("doc_id", *tiebreakers)
        .drop(*tiebreakers)
    )
    return sorted_df.mapInArrow(
        tokenize_partition,
        "doc_id long, shard long, offset long, n_tokens long, ids binary",
    )


def _count_token_ids(tokens_df: DataFrame, encoder: TextEncoder) -> np.ndarray:
    vocab_size = encoder.id_count
    id_type = encoder.id_type

    def count_partition_ids(batches: Batches) -> Batches:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            counts += np.bincount(
                _concat_token_ids(batch, id_type), minlength=vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    totals = (
        tokens_df.select("ids")
        .mapInArrow(count_partition_ids, "id long, count long")
        .groupBy("id")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _concat_token_ids(rows: pa.RecordBatch | pa.Table, id_type: str) -> np.ndarray:
    return np.frombuffer(b"".join(rows["ids"].to_pylist()), id_type)


def _write_files(
    root: str,
    starts: dict[int, int],
    encoder: Encoder,
    id_type: str,
    block_ids: int,
    file_ids: int,
    batches: Batches,
) -> Batches:
    bucket = Bucket(root)
    for file_start, file_batches in groupby(
        _split_batches_by_file(starts, file_ids, batches), itemgetter(0)
    ):
        table = pa.Table.from_batches(batch for _, batch in file_batches)
        bits, checkpoints = encoder.encode(_concat_token_ids(table, id_type), block_ids)
        columns = (
            table["doc_id"].fill_null(0),
            table["doc_id"].is_null(),
            table["n_tokens"],
        )
        index = np.rec.fromarrays(
            [column.to_numpy() for column in columns], _DOCUMENT_DTYPE
        )
        header = struct.pack(
            _HEADER, _MAGIC, file_start, len(index), block_ids, len(checkpoints)
        )
        content = b"".join(
            [header, index.tobytes(), checkpoints.astype("<i8").tobytes(), bits]
        )
        bucket.write(
            f"tokens-{file_start:018d}.huf",
            content + zlib.crc32(content).to_bytes(4, "little"),
        )
        yield pa.record_batch({"files": [1]})


def _split_batches_by_file(
    starts: dict[int, int], file_ids: int, batches: Batches
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (file start offset, batch slice) pairs. Files roll over at an offset gap or a multiple of `file_ids`."""
    file_start = prev_end = -1
    for batch in batches:
        doc_starts = (
            np.array([starts[shard] for shard in batch["shard"].to_pylist()])
            + batch["offset"].to_numpy()
        )
        doc_ends = doc_starts + batch["n_tokens"].to_numpy()
        gap_counts = np.cumsum(doc_starts != np.append(prev_end, doc_ends[:-1]))
        for start_row, end_row in _run_bounds(gap_counts, doc_starts // file_ids):
            if (
                doc_starts[start_row] != prev_end
                or doc_starts[start_row] // file_ids != file_start // file_ids
            ):
                file_start = int(doc_starts[start_row])
            prev_end = doc_ends[end_row - 1]
            yield file_start, batch[start_row:end_row]


def _run_bounds(*keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the (start, end) indices of each run of consecutive equal keys. Keys must be non-negative."""
    return pairwise(
        [*np.flatnonzero(np.diff(keys, prepend=-1).any(axis=0)).tolist(), len(keys[0])]
    )
