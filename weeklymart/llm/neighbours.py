"""Approximate nearest neighbour search by Euclidean distance over learned partitions.

Each vector is assigned to the partition the router ranks highest. A query probes several partitions in ranked order
and runs an exact search within each. The number of probes is tuned against brute-force search when the index is
built. Large partitions are split into cells and large query sets into blocks to bound memory per task.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weeklymart.llm.routing import NestedRouter, Router, fit_router
from weeklymart.llm.rows import seeded_sample, in_seeded_sample
from weeklymart.llm.tasks import broadcast_value
from weeklymart.session import get_task_count
from weeklymart.sources.scratch import interim_table, materialize

SAMPLE_ROWS, SAMPLE_ROWS_PER_PART = 10_000, 32
# Limit on the total number of router weights, since they are collected and broadcast.
MAX_ROUTER_NUMBERS = 16_000_000
TRIAL_QUERIES = 256
# Number of vector components per cell or query block, and number of distances computed per batch.
CELL_NUMBERS = 2_000_000
DISTANCES_AT_ONCE = 1_000_000
MIN_CELL_ROWS = 256
_FOUND = "query_id long, vec_id long, score double, part int"


@dataclass(frozen=True)
class VectorIndex:
    """An index of materialized `rows` (`vec_id`, `embedding`, `part`), with `recall` measured at `probes` probes."""

    rows: DataFrame
    dimensions: int
    router: Router | NestedRouter | None
    part_sizes: list[int]
    probes: int = 1
    recall: float = 1.0


def build_index(
    vectors: DataFrame,
    k: int = 10,
    target_recall: float = 0.97,
    parts: int | None = None,
    sample_rows: int = SAMPLE_ROWS,
    seed: int = 0,
) -> VectorIndex:
    """Index the valid rows of `vectors` (`vec_id`, `embedding`), training each router on at most `sample_rows` rows.

    By default, the partition count `parts` scales with the square root of the row count. If that is more than twice
    what one sample can support, each partition is split again by its own router, which a task fits on a sample of
    that partition.

    A separate sample of `TRIAL_QUERIES` rows is then searched by brute force to find the smallest number of probes
    that reaches `target_recall` for the `k` nearest neighbours.

    A row is excluded if its id is null, or if its vector is null, empty or all zeros, has a null or non-finite
    component, or differs from the most common length (ties go to the shorter length). Rows are deduplicated by id,
    keeping the lexicographically smallest vector. Other columns are ignored. An empty index returns no results.
    """
    dimension_counts = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("embedding").alias("size"))
        .count()
        .orderBy(F.desc("count"), "size")
    )
    dimensions, row_count = dimension_counts.first() or (0, 0)
    if not row_count:
        return VectorIndex(
            _filter_valid_vectors(vectors).withColumn("part", F.lit(0)), 0, None, []
        )

    with interim_table(
        _deduplicate_vectors(vectors, dimensions), "vectors"
    ) as deduplicated:
        sample = np.unique(
            _to_matrix(
                seeded_sample(deduplicated, "vec_id", sample_rows, seed).toArrow()[
                    "embedding"
                ]
            ),
            axis=0,
        )
        target_parts = parts or min(
            math.isqrt(row_count) // 4, MAX_ROUTER_NUMBERS // dimensions
        )
        router = fit_router(
            sample,
            max(
                1,
                min(
                    target_parts, len(sample) // (1 if parts else SAMPLE_ROWS_PER_PART)
                ),
            ),
            seed,
        )
        index = _partition_vectors(router, deduplicated, dimensions)
    if row_count > sample_rows and target_parts > 2 * router.parts:
        index = _partition_vectors(
            _build_nested_router(index, target_parts, sample_rows, seed),
            index.rows,
            dimensions,
        )

    trial_queries = materialize(
        seeded_sample(index.rows, "vec_id", TRIAL_QUERIES, seed + 1), "trials"
    )
    recall_curve = recall_by_probes(index, trial_queries, k)
    probes = min(
        int(np.searchsorted(recall_curve, target_recall)) + 1, len(recall_curve)
    )
    return replace(index, probes=probes, recall=float(recall_curve[probes - 1]))


def search(
    index: VectorIndex, queries: DataFrame, k: int = 10, probes: int | None = None
) -> DataFrame:
    """Return `query_id`, `rank` (1-based), `vec_id` and `score` for each query's approximate nearest neighbours.

    `queries` follows the same schema and validation rules as the indexed vectors. Self-matches are excluded. The score
    is the double-precision Euclidean distance between the original vectors; ties go to the smaller id. A query probes
    additional partitions until it has enough candidates, so it always returns `k` rows, or all available rows.
    """
    return _search(index, queries, k, probes or index.probes).select(
        "query_id", "rank", "vec_id", "score"
    )


def recall_by_probes(index: VectorIndex, queries: DataFrame, k: int = 10) -> np.ndarray:
    """Return recall@k for 1, 2, ... probed partitions, using brute-force search as the ground truth."""
    parts = len(index.part_sizes)
    routes = _deduplicate_vectors(queries, index.dimensions).select(
        F.col("vec_id").alias("query_id"), _route(index, k, parts).alias("route")
    )
    ground_truth = _search(index, queries, k, parts).join(routes, "query_id")
    hits_by_probe = dict(
        ground_truth.groupBy(F.array_position("route", F.col("part"))).count().collect()
    )
    cumulative_hits = np.cumsum(
        [hits_by_probe.get(probe_idx + 1, 0) for probe_idx in range(parts)]
    )
    return cumulative_hits / cumulative_hits[-1] if hits_by_probe else np.ones(parts)


def _partition_vectors(
    router: Router | NestedRouter, vectors: DataFrame, dimensions: int
) -> VectorIndex:
    broadcast_router = broadcast_value(vectors.sparkSession, router)

    @F.arrow_udf("int")
    def assign_partition(embeddings: pa.Array) -> pa.Array:
        return pa.array(broadcast_router.value.home(_to_matrix(embeddings)), pa.int32())

    rows = materialize(
        vectors.withColumn("part", assign_partition("embedding")), "index"
    )
    part_sizes = dict(rows.groupBy("part").count().collect())
    return VectorIndex(
        rows,
        dimensions,
        router,
        [part_sizes.get(part, 0) for part in range(router.parts)],
    )


def _build_nested_router(
    index: VectorIndex, parts: int, sample_rows: int, seed: int
) -> NestedRouter:
    """Build a two-level router with about `parts` partitions, splitting existing ones in proportion to their size."""
    part_sizes = index.part_sizes
    num_features = index.dimensions + 1

    def fit_inner_router(group: pa.Table) -> pa.Table:
        part = group["part"][0].as_py()
        sample = np.unique(
            _to_matrix(group.sort_by("vec_id")["embedding"][:sample_rows]), axis=0
        )
        inner_parts = min(
            round(parts * part_sizes[part] / sum(part_sizes)),
            len(sample) // SAMPLE_ROWS_PER_PART,
        )
        router = fit_router(sample, max(inner_parts, 1), seed)
        return pa.table(
            {
                "part": [part],
                "centre": [router.centre],
                "scale": [router.scale],
                "flat": [router.weights.ravel()],
            }
        )

    sampled = index.rows.filter(
        in_seeded_sample(
            "vec_id",
            F.try_divide(F.lit(sample_rows), _lookup_by_partition(part_sizes)),
            seed + 2,
        )
    )
    grouped = sampled.repartition(len(part_sizes), "part").groupBy("part")
    router_params = grouped.applyInArrow(
        fit_inner_router,
        "part long, centre array<double>, scale double, flat array<double>",
    ).toArrow()
    inner_routers = [replace(index.router, weights=np.zeros((num_features, 1)))] * len(
        part_sizes
    )
    for part, centre, scale, flat_weights in zip(
        *(column.to_numpy() for column in router_params.columns)
    ):
        inner_routers[part] = Router(
            centre, scale, flat_weights.reshape(num_features, -1)
        )
    return NestedRouter(index.router, inner_routers)


def _lookup_by_partition(values: list[int]) -> Column:
    """Look up the value for each row's `part`. A JSON literal adds even a long list to the plan in one JVM call."""
    return F.from_json(F.lit(json.dumps(values)), "array<long>")[F.col("part")]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return vectors.select(F.col("vec_id").cast("long"), "embedding").filter(is_valid)


def _deduplicate_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    valid_vectors = _filter_valid_vectors(vectors).filter(
        F.size("embedding") == dimensions
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    combined = (
        embeddings.combine_chunks()
        if isinstance(embeddings, pa.ChunkedArray)
        else embeddings
    )
    return combined.flatten().to_numpy().astype(np.float64).reshape(len(combined), -1)


def _route(index: VectorIndex, k: int, probes: int) -> Column:
    """Return the partitions to probe for the query in `embedding`, in descending order of probability."""
    broadcast_router = broadcast_value(index.rows.sparkSession, index.router)
    part_sizes = np.array(index.part_sizes)

    def select_partitions(queries: np.ndarray) -> list[np.ndarray]:
        rankings = np.argsort(
            -broadcast_router.value.log_probabilities(queries), axis=1, kind="stable"
        )
        probe_counts = np.maximum(
            (part_sizes[rankings].cumsum(axis=1) <= k).sum(axis=1) + 1, probes
        )
        return [
            ranking[:count].copy() for ranking, count in zip(rankings, probe_counts)
        ]

    @F.arrow_udf("array<int>")
    def route_queries(embeddings: pa.Array) -> pa.Array:
        batches = np.array_split(
            _to_matrix(embeddings),
            math.ceil(len(embeddings) * len(part_sizes) / DISTANCES_AT_ONCE),
        )
        return pa.array(
            [route for batch in batches for route in select_partitions(batch)],
            pa.list_(pa.int32()),
        )

    return route_queries("embedding")


def _search(index: VectorIndex, queries: DataFrame, k: int, probes: int) -> DataFrame:
    spark = index.rows.sparkSession
    candidates = (
        _search_cells(index, queries, k, probes)
        if index.router
        else spark.createDataFrame([], _FOUND)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(F.col("rank") <= k)


def _search_cells(
    index: VectorIndex, queries: DataFrame, k: int, probes: int
) -> DataFrame:
    """Return each query's `k` nearest neighbours within every cell it probes."""
    num_tasks = get_task_count(index.rows.sparkSession)
    queries = _deduplicate_vectors(queries, index.dimensions)
    max_rows = max(CELL_NUMBERS // index.dimensions, 1)
    rows_per_cell = min(
        max_rows, max(sum(index.part_sizes) // num_tasks, MIN_CELL_ROWS)
    )
    num_cells = _lookup_by_partition(
        [max(math.ceil(size / rows_per_cell), 1) for size in index.part_sizes]
    ).cast("int")
    num_blocks = F.lit(max(math.ceil(queries.count() / max_rows), 1))

    def hash_to_bucket(count: Column) -> Column:
        return F.pmod(F.xxhash64("vec_id"), count).cast("int")

    def explode_buckets(count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), count - 1))

    def rerank(query_block: pa.Table, cell: pa.Table) -> pa.Table:
        return _rerank(query_block, cell, k)

    indexed = index.rows.withColumn("cell", hash_to_bucket(num_cells)).withColumn(
        "block", explode_buckets(num_blocks)
    )
    routed = queries.withColumn("part", F.explode(_route(index, k, probes)))
    routed = routed.withColumn("cell", explode_buckets(num_cells)).withColumn(
        "block", hash_to_bucket(num_blocks)
    )
    keys = ["part", "cell", "block"]
    query_groups, index_groups = (
        df.repartition(num_tasks, *keys).groupBy(*keys) for df in (routed, indexed)
    )
    return query_groups.cogroup(index_groups).applyInArrow(rerank, _FOUND)


def _rerank(query_block: pa.Table, cell: pa.Table, k: int) -> pa.Table:
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(query_block) and len(cell):
        ids, points = _drop_excess_duplicates(
            cell["vec_id"].to_numpy(), _to_matrix(cell["embedding"]), k + 1
        )
        for batch in query_block.combine_chunks().to_batches(
            max(DISTANCES_AT_ONCE // len(ids), 1)
        ):
            queries = _to_matrix(batch["embedding"])
            candidate_masks = _candidate_mask(queries, points, k + 1)
            for query_id, query, mask in zip(
                batch["vec_id"].to_pylist(), queries, candidate_masks, strict=True
            ):
                candidates = np.flatnonzero(mask & (ids != query_id))
                scores = np.sqrt(((points[candidates] - query) ** 2).sum(axis=1))
                top_k = np.lexsort([ids[candidates], scores])[:k]
                results.append(
                    (
                        np.full(len(top_k), query_id),
                        ids[candidates[top_k]],
                        scores[top_k],
                    )
                )
    columns = [np.concatenate(column) for column in zip(*results)]
    part_ids = np.resize(cell["part"][:1].to_numpy(), len(columns[0]))
    return pa.table([*columns, part_ids], ["query_id", "vec_id", "score", "part"])


def _drop_excess_duplicates(
    ids: np.ndarray, points: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep at most `count` copies of each vector, choosing the smallest ids because they win distance ties."""
    _, group_ids = np.unique(
        points.view(f"V{points[0].nbytes}").ravel(), return_inverse=True
    )
    order = np.lexsort([ids, group_ids])
    keep_indices = order[
        np.arange(len(order)) - np.searchsorted(group_ids[order], group_ids[order])
        < count
    ]
    return ids[keep_indices], points[keep_indices]


def _candidate_mask(queries: np.ndarray, points: np.ndarray, count: int) -> np.ndarray:
    """Flag points that may be among each query's `count` nearest, using a matrix product and a rounding error bound."""
    sq_norm_sums = (queries**2).sum(axis=1)[:, None] + (points**2).sum(axis=1)
    sq_distances = sq_norm_sums - 2 * queries @ points.T
    error_bounds = sq_norm_sums * (8 * np.finfo(float).eps * (points.shape[1] + 2))
    kth = min(count, len(points)) - 1
    return ~(
        sq_distances - error_bounds
        > np.partition(sq_distances + error_bounds, kth, axis=1)[:, kth, None]
    )
