"""Tests for SimHash fingerprints, near-duplicate pairs and clusters, checked against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.support import random_text, stored_rows, table, write_corpus
from tests.support import collect_sorted_rows
from weeklymart.llm import queries, simhash
from weeklymart.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)
from weeklymart.operators.components import component_roots


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_clusters(texts):
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in texts}
    clusters = {doc_id: {doc_id} for doc_id in fingerprints}
    for left_id, right_id in combinations(fingerprints, 2):
        if (fingerprints[left_id] ^ fingerprints[right_id]).bit_count() <= 2:
            merged = clusters[left_id] | clusters[right_id]
            clusters |= dict.fromkeys(merged, merged)
    return sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", min(clusters[doc_id]))
        for doc_id in fingerprints
    )


def use_multiple_trees(monkeypatch):
    monkeypatch.setattr(simhash, "SINGLE_TREE_DEPTH", 1)
    monkeypatch.setattr(simhash, "OVERLAPPING_LEVELS", 1)


def test_simhash_groups_match_brute_force(spark, sample_tables, tmp_path):
    edge_cases = [
        None,
        "",
        " \t\x0b",
        "One",
        "one  TWO",
        "É\u00a0x y\x1cz",
        "é\u00a0x y\x1cz",
        "a b c d",
        random_text(1, 70_000),
    ]
    texts = [
        (row["doc_id"], row["text"])
        for row in stored_rows(sample_tables, "documents")[:400]
    ]
    texts += [(-1 - n, text) for n, text in enumerate(edge_cases)]
    texts += [
        (10_000 + n, f"{random_text(2, 600)} {random_text(n, n % 5)}")
        for n in range(40)
    ]
    expected = reference_clusters(texts)
    assert (
        collect_sorted_rows(
            queries.simhash_groups(spark, write_corpus(tmp_path, documents=texts))
        )
        == expected
    )
    assert len({row[1] for row in expected}) > len({row[2] for row in expected})


@pytest.mark.parametrize("distance, several_trees", [(2, False), (5, False), (2, True)])
def test_finds_each_close_pair_exactly_once_across_shards(
    spark, monkeypatch, distance, several_trees
):
    if several_trees:
        use_multiple_trees(monkeypatch)
    rng, points = random.Random(distance), set()
    for _ in range(30):
        point = rng.getrandbits(64)
        for _ in range(60):
            points.add(point := point ^ 1 << rng.randrange(64))
    fingerprints = spark.createDataFrame(
        pa.table({"fingerprint": pa.array(points, pa.uint64()).view(pa.int64())})
    )
    pairs = collect_sorted_rows(
        find_close_pairs(fingerprints, distance, shard_points=300)
    )
    actual = sorted(tuple(sorted(value % 2**64 for value in pair)) for pair in pairs)
    assert actual == [
        pair
        for pair in combinations(sorted(points), 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    ]


def test_routing_fan_out_stays_bounded_as_shard_count_grows():
    points = np.random.default_rng(0).integers(2**64, size=100_000, dtype=np.uint64)
    bit_mask = np.uint64(2**21 - 1)
    shallow_visits, deep_visits = (
        len(
            simhash._build_routing_tree(points, depth, bit_mask).shards_of(points, 2)[0]
        )
        for depth in (7, 11)
    )
    assert deep_visits < 1.2 * shallow_visits < 6 * len(points)


@pytest.mark.parametrize("several_trees", [False, True])
def test_links_only_connects_dense_clusters_with_far_fewer_edges_than_pairs(
    spark, monkeypatch, several_trees
):
    if several_trees:
        use_multiple_trees(monkeypatch)
    hypercube_points = [
        (prefix << 40) + low_bits for prefix in (0, 255) for low_bits in range(1_024)
    ]
    edges = find_close_pairs(
        spark.createDataFrame(pa.table({"fingerprint": hypercube_points})),
        2,
        links_only=True,
    ).toArrow()
    assert len(edges) < len(hypercube_points) * (10 + 45) / 2 / 3
    roots = collect_sorted_rows(component_roots(spark.createDataFrame(edges)))
    assert roots == [
        (point, point >> 40 << 40) for point in hypercube_points if point % 1_024
    ]


def test_deduplication_keeps_one_row_per_cluster_with_null_and_duplicate_ids(
    spark_as_if_large,
):
    duplicates = [
        (doc_id, random_text(1)) for doc_id in (9, 4, 4, None, *range(20, 60))
    ]
    rows = [
        *duplicates,
        (4, random_text(2)),
        (None, random_text(3)),
        (None, random_text(3)),
        (7, None),
        (6, ""),
    ]
    documents = table(spark_as_if_large, "documents", rows)
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert set(actual := collect_sorted_rows(deduplicated, "doc_id", "text")) == {
        (None, random_text(3)),
        (4, random_text(1)),
        (4, random_text(2)),
        (6, ""),
    }
    assert len(actual) == 4


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(table(spark, "documents", [])).isEmpty()
