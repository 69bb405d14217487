"""Tests for learned partitioning and approximate nearest-neighbour search, checked against brute force."""

import math
from unittest.mock import patch

import numpy as np
import pytest

from tests.llm.support import stored_rows, table
from tests.support import collect_sorted_rows
from weeklymart.llm import neighbours, queries
from weeklymart.llm.neighbours import build_index, search
from weeklymart.llm.routing import MAX_IMBALANCE, partition_graph, build_knn_graph


def make_clustered_vectors(count):
    rng = np.random.default_rng(0)
    return (
        4 * rng.normal(size=(20, 8))[rng.integers(20, size=count)]
        + rng.normal(size=(count, 8))
    ).astype(np.float32)


def brute_force_knn(vectors, query_ids, k=10):
    for query_id in sorted(query_ids):
        candidates = sorted(
            (math.dist(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        )
        for rank, (distance, vec_id) in enumerate(candidates[:k], 1):
            yield query_id, rank, vec_id, pytest.approx(distance)


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_graph_partitions_are_balanced_with_low_edge_cut():
    points = make_clustered_vectors(2_000)
    graph = build_knn_graph(points, 10)
    partition_ids = partition_graph(points, graph, 10, np.random.default_rng(0))
    assert np.bincount(partition_ids).max() <= math.ceil(MAX_IMBALANCE * 200)
    assert (partition_ids[graph] != partition_ids[:, None]).mean() < 0.15


def test_clustered_vectors_need_few_probes_with_small_training_sample(spark):
    vectors = dict(enumerate(make_clustered_vectors(3_000).tolist()))
    embeddings = table(spark, "embeddings", vectors.items())
    index = build_index(embeddings, parts=16, sample_rows=1_000)
    assert sum(index.part_sizes) == 3_000 and index.probes <= 3 and index.recall >= 0.97
    actual = collect_sorted_rows(search(index, embeddings.filter("vec_id % 100 = 0")))
    assert recall(actual, list(brute_force_knn(vectors, range(0, 3_000, 100)))) >= 0.9


def test_partitions_are_subdivided_when_training_sample_is_too_small(spark):
    vectors = dict(enumerate(make_clustered_vectors(6_000).tolist())) | {
        6_000 + n: [1.0] * 8 for n in range(3_000)
    }
    embeddings = table(spark, "embeddings", vectors.items())
    index = build_index(embeddings, sample_rows=256)
    assert (
        index.router.top.parts <= 8 < len(index.part_sizes)
        and sum(index.part_sizes) == 9_000
    )
    assert index.probes <= len(index.part_sizes) / 3
    actual = collect_sorted_rows(search(index, embeddings.filter("vec_id % 100 = 0")))
    assert recall(actual, list(brute_force_knn(vectors, range(0, 9_000, 100)))) >= 0.9


def test_search_skips_invalid_rows_and_breaks_ties_by_lowest_id_across_cells_and_blocks(
    spark,
):
    valid = {n: [1.0, 1.0] for n in range(30)} | {
        30 + n: [float(n % 4), float(n // 4 - 9)] for n in range(12)
    }
    valid[50] = [float(2**100), 1.0]
    invalid = [
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [1, -math.inf],
        [1, 1, 1],
        [1] * 100_000,
    ]
    rows = [
        *valid.items(),
        *enumerate(invalid, 60),
        (None, [1, 1]),
        (0, [1, 1]),
        (30, [9, 9]),
    ]
    embeddings = table(spark, "embeddings", rows)
    with patch.object(neighbours, "CELL_NUMBERS", 32):
        index = build_index(embeddings, 3, parts=6)
        assert collect_sorted_rows(search(index, embeddings, 3, probes=6)) == list(
            brute_force_knn(valid, valid, 3)
        )
    all_neighbours = search(index, embeddings.filter("vec_id = 30"), 100, probes=1)
    assert collect_sorted_rows(all_neighbours) == list(
        brute_force_knn(valid, [30], 100)
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_returns_no_rows_for_fewer_than_two_vectors(spark, rows):
    embeddings = table(spark, "embeddings", rows)
    assert (
        collect_sorted_rows(
            search(build_index(embeddings), embeddings),
            "query_id",
            "rank",
            "vec_id",
            "score",
        )
        == []
    )


def test_recall_on_sample_data_is_at_least_90_percent(spark, large_tables):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in stored_rows(large_tables, "embeddings")
    }
    actual = collect_sorted_rows(queries.nearest_embeddings(spark, large_tables))
    expected = list(
        brute_force_knn(vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0])
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected] and recall(
        actual, expected
    ) >= 0.9
    assert all(
        math.isclose(row[3], math.dist(vectors[row[0]], vectors[row[2]]), rel_tol=1e-14)
        for row in actual
    )
