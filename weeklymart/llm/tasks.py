"""Helpers for running Python UDFs with bounded memory and broadcasting size-limited models."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from weeklymart.operators.frames import repartition_small_input

# Process texts in slices of at most this many bytes plus one text, so that derived arrays fit in the CPU cache.
SLICE_BYTES = 256 * 1024
BATCH_BYTES = 4 * 1024 * 1024
MAX_BROADCAST_BYTES = 512 * 1024 * 1024
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def broadcast_value(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a value of at most `MAX_BROADCAST_BYTES`.

    Each Python worker deserializes it once and caches it across tasks.
    """
    data = cloudpickle.dumps(value)
    if len(data) > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"a {type(value).__name__} of {len(data)} bytes is too large to broadcast"
        )
    return spark.sparkContext.broadcast(_PickledValue(data))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python at `BATCH_BYTES`, unless the session already sets a limit.

    Spark's default allows 10,000 texts per batch, and both the JVM and the worker hold several copies of them. The
    setting is not restored afterwards because DataFrames are evaluated lazily.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def prepare_for_udf(df: DataFrame, partition_key: str) -> DataFrame:
    """Prepare for an expensive text UDF: cap the Arrow batch size and repartition small inputs to use all cores."""
    limit_arrow_batch_size(df.sparkSession)
    return repartition_small_input(df, partition_key)


def to_utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches into slices whose `text` column holds at most `slice_bytes` bytes plus one text."""
    for batch in batches:
        yield from (
            batch[start:end] for start, end in _slice_bounds(batch["text"], slice_bytes)
        )


def map_texts(
    text: Column | str,
    func: Callable[[list[bytes]], Iterable[Any]],
    return_type: pa.DataType,
) -> Column:
    """Apply `func` as an Arrow UDF. It receives a slice of texts as UTF-8 bytes and returns one value per text."""

    def map_slices(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(func(texts[start:end].to_pylist()), return_type)
            for start, end in _slice_bounds(texts)
        ]
        return pa.concat_arrays(results or [pa.array([], return_type)])

    return F.arrow_udf(map_slices, from_arrow_type(return_type))(to_utf8(text))


def _slice_bounds(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    _, start_indices = np.unique(
        (np.cumsum(sizes) - sizes) // slice_bytes, return_index=True
    )
    return pairwise([*start_indices.tolist(), len(texts)])


class _PickledValue:
    """Wrapper around serialized bytes that unpickles to the original value.

    Needed because broadcasts use standard pickle, which serializes classes by name only.
    """

    def __init__(self, data: bytes) -> None:
        self.data = data

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.data,)
