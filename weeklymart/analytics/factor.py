"""Leading factor of weekly returns across all companies (uncentred PCA)."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weeklymart.operators.series import collect_series_arrays
from weeklymart.sources.scratch import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_CELLS = 4_000_000


def compute_leading_factor(returns_df: DataFrame, clip: float = 0.5) -> DataFrame:
    """Compute the leading right singular vector of the company-by-week matrix of clipped returns.

    Missing returns are treated as 0. The result is the leading eigenvector of the week-by-week Gram matrix. Each task
    computes a partial Gram matrix and Spark sums them, so only the total is collected to the driver. Its size depends
    on the number of weeks, not the number of companies.
    """
    clipped_df = returns_df.withColumn(
        "weekly_return", F.greatest(F.lit(-clip), F.least(F.lit(clip), "weekly_return"))
    )
    series_df = materialize(
        collect_series_arrays(clipped_df, "weekly_return"), "return-series"
    )
    series_df = series_df.select(
        "values", F.transform("weeks", F.unix_date).alias("days")
    )
    week_counts = sorted(
        series_df.select(F.explode("days").alias("day"))
        .groupBy("day")
        .count()
        .collect()
    )

    days = np.array([row["day"] for row in week_counts])
    eigenvector, explained_share = (
        _leading_eigenvector(_gram_matrix(series_df, days))
        if week_counts
        else ([], None)
    )
    columns = {
        "week_start": pa.array(days.tolist(), pa.date32()),
        "companies": pa.array([row["count"] for row in week_counts], pa.int64()),
        "factor_value": pa.array(eigenvector, pa.float64()),
        "explained_share": pa.array([explained_share] * len(week_counts), pa.float64()),
    }
    return returns_df.sparkSession.createDataFrame(pa.table(columns))


def _gram_matrix(series_df: DataFrame, days: np.ndarray) -> np.ndarray:
    partials_df = series_df.mapInArrow(
        partial(_partial_gram, days), "cell bigint, product double"
    )
    cell_sums = (
        partials_df.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    )
    gram = np.zeros((len(days), len(days)))
    gram.flat[cell_sums["cell"].to_numpy()] = cell_sums["product"].to_numpy()
    return gram


def _partial_gram(
    days: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    gram = np.zeros((len(days), len(days)))
    rows_per_block = max(1, BLOCK_CELLS // len(days))
    for batch in batches:
        for start in range(0, batch.num_rows, rows_per_block):
            block = batch.slice(start, rows_per_block)
            row_indices = np.repeat(
                np.arange(block.num_rows), block["days"].value_lengths().to_numpy()
            )
            matrix = np.zeros((block.num_rows, len(days)))
            matrix[
                row_indices, days.searchsorted(block["days"].flatten().to_numpy())
            ] = (block["values"].flatten().to_numpy())
            gram += matrix.T @ matrix
    cell_indices = np.flatnonzero(np.tril(gram))
    yield pa.record_batch({"cell": cell_indices, "product": gram.flat[cell_indices]})


def _leading_eigenvector(lower_triangle: np.ndarray) -> tuple[np.ndarray, float | None]:
    """Return the leading unit eigenvector and its eigenvalue as a fraction of the trace.

    The sign is chosen so that the first entry with the largest magnitude is positive.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(lower_triangle)
    vector = eigenvectors[:, -1]
    trace = np.trace(lower_triangle)
    max_abs_index = np.argmax(np.abs(vector) >= np.abs(vector).max() * (1 - 1e-12))
    return vector * np.sign(vector[max_abs_index]), (
        eigenvalues[-1] / trace if trace > 0 else None
    )
