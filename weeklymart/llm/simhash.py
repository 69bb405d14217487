"""Near-duplicate detection with SimHash (Charikar, STOC 2002) and exact vantage-point tree search (Yianilos, 1993).

Fingerprints are deduplicated first, so any number of exact duplicates becomes one point. The top levels of the tree
partition the points into shards, and each point also queries the shards that its search radius overlaps. Each shard
then builds its subtree within a task. Branches are pruned only by the triangle inequality, so no pair is missed.

Each level increases the number of shards a query overlaps by about a third. Very large corpora therefore use
`max_distance + 1` trees, whose upper levels measure distance on disjoint bit masks. A close pair matches exactly on at
least one mask, so that tree's upper levels cannot separate it. Only the lower levels replicate queries, and the
shuffle grows linearly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weeklymart.llm.rows import identity, seeded_sample, select_rows_by_identity
from weeklymart.llm.tasks import Batches, prepare_for_udf, map_texts, broadcast_value
from weeklymart.operators.components import component_roots
from weeklymart.operators.joins import join_lookup
from weeklymart.session import get_task_count
from weeklymart.sources.scratch import interim_table, materialize

HASH_SEED = 42
SHARD_POINTS = 250_000
LEAF_POINTS = 128
# The sample only determines shard boundaries. It affects skew, but never which pairs are found.
SAMPLE_PER_SHARD, MAX_SAMPLE = 64, 4_000_000
VANTAGE_TRIALS = 8
# Past SINGLE_TREE_DEPTH, use multiple trees in which only the bottom OVERLAPPING_LEVELS compare all bits.
SINGLE_TREE_DEPTH, OVERLAPPING_LEVELS = 10, 6
_ALL_BITS = np.uint64(2**64 - 1)
_SHINGLES_AT_ONCE = 32_768
_QUERIES_AT_ONCE = 4_096


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (64 bits as a long) and `component_id` for every row of `documents`.

    Fingerprints within Hamming distance `max_distance` are linked, and `component_id` is the minimum id in the
    connected component. Null, empty and blank texts have fingerprint zero and are linked like any other; long texts
    are not truncated. Null ids sort last when choosing the minimum. Duplicate rows are preserved, other columns are
    ignored, and empty input produces empty output.
    """
    groups_df = _assign_groups(documents, shingle_words, max_distance)
    return groups_df.select(
        "identity.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row with the minimum id from each `near_duplicate_groups` group, preserving all columns."""
    groups_df = _assign_groups(documents, shingle_words, max_distance)
    copies = (F.col("identity") == F.col("first")).cast("int").alias("copies")
    return select_rows_by_identity(
        documents, identity(), groups_df.select("identity", copies), F.max
    )


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes, counting duplicates.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than `shingle_words` words is a
    single shingle. Tied bits are set to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return map_texts(
        text,
        lambda texts: [_compute_fingerprint(text, shingle_words) for text in texts],
        pa.int64(),
    )


def find_close_pairs(
    points_df: DataFrame,
    max_distance: int,
    shard_points: int = SHARD_POINTS,
    links_only: bool = False,
) -> DataFrame:
    """Return each pair (`one`, `other`) of distinct `fingerprint` values within Hamming distance `max_distance`, once.

    With `links_only`, each leaf's pairs are reduced to a minimal edge set with the same connectivity, so a dense
    cluster of near-duplicates does not emit every pair. `points_df` is read three times, so it should be materialized.
    """
    num_points = points_df.count()
    num_shards = max(
        num_points / shard_points,
        min(get_task_count(points_df.sparkSession), num_points / LEAF_POINTS),
        1,
    )
    depth = math.ceil(math.log2(num_shards))
    sample = seeded_sample(
        points_df, "fingerprint", min(SAMPLE_PER_SHARD << depth, MAX_SAMPLE), seed=0
    ).toArrow()
    num_trees = max_distance + 1 if depth > SINGLE_TREE_DEPTH else 0
    masks = [
        np.uint64(sum(1 << bit for bit in range(tree_id, 64, num_trees)))
        for tree_id in range(num_trees)
    ] or [np.uint64(0)]
    routing_trees = [
        _build_routing_tree(_as_uint64(sample["fingerprint"]), depth, mask)
        for mask in masks
    ]
    route = partial(
        _route_to_shards,
        broadcast_value(points_df.sparkSession, routing_trees),
        max_distance,
    )
    routed_df = points_df.select("fingerprint").mapInArrow(
        route, "tree long, shard long, fingerprint long, at_home boolean"
    )

    def find_shard_pairs(batches: Batches) -> Batches:
        shard = pa.Table.from_batches(batches)
        for pairs in _search_shard(shard, max_distance):
            # Deduplicate across trees: a pair is emitted by the first tree on whose mask both fingerprints match.
            owner_tree_ids = np.argmax(
                [(pairs[0] ^ pairs[1]) & mask == 0 for mask in masks], axis=0
            )
            pairs = np.ascontiguousarray(
                pairs[:, owner_tree_ids == shard["tree"][0].as_py()]
            )
            yield pa.record_batch(
                list((_to_star_edges(pairs) if links_only else pairs).view(np.int64)),
                ["one", "other"],
            )

    # Set the partition count explicitly: the rows are small, but the search is expensive.
    grouped_shards = routed_df.repartition(
        len(routing_trees) << depth, "tree", "shard"
    ).groupBy("tree", "shard")
    return grouped_shards.applyInArrow(find_shard_pairs, "one long, other long")


def _assign_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `identity` and `fingerprint`, plus `first`, the identity of its group's canonical document."""
    texts_df = prepare_for_udf(documents.select("doc_id", "text"), "doc_id")
    fingerprints_df = materialize(
        texts_df.select(
            identity(), fingerprint("text", shingle_words).alias("fingerprint")
        ),
        "prints",
    )
    sort_key = F.struct(F.col("identity.doc_id").isNull(), "identity")
    points_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(sort_key).alias("least")),
        "points",
    )

    # Materialize the edges so the search and the next Python step don't share a task, where each would need a worker.
    with interim_table(
        find_close_pairs(
            points_df.select("fingerprint"), max_distance, links_only=True
        ),
        "links",
    ) as edges_df:
        roots_df = component_roots(edges_df).toDF("fingerprint", "root")
    components_df = points_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    components_df = materialize(components_df, "rooted")
    canonical_df = components_df.groupBy("root").agg(
        F.min("least")["identity"].alias("first")
    )
    return join_lookup(
        fingerprints_df,
        join_lookup(components_df, canonical_df, ["root"]).select(
            "fingerprint", "first"
        ),
        ["fingerprint"],
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    digest = xxhash.xxh64_digest
    for start in range(0, num_shingles, _SHINGLES_AT_ONCE):
        shifted = (
            words[start + offset : start + offset + _SHINGLES_AT_ONCE]
            for offset in range(width)
        )
        digests = b"".join(
            [digest(shingle, HASH_SEED) for shingle in map(b" ".join, zip(*shifted))]
        )
        bit_counts += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def _as_uint64(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return values.to_numpy().view(np.uint64)


def _hamming_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.bitwise_count(points ^ others).astype(np.int16)


def _best_split(points: np.ndarray) -> tuple[np.uint64, int]:
    """Try a few candidates and return the vantage point and radius that split the points most evenly."""
    candidates = points[:: -(-len(points) // VANTAGE_TRIALS)]
    inside_counts = np.array(
        [
            np.bincount(_hamming_distances(points, vantage), minlength=65)
            for vantage in candidates
        ]
    ).cumsum(axis=1)
    best_idx, radius = np.unravel_index(
        np.abs(2 * inside_counts - len(points)).argmin(), inside_counts.shape
    )
    return candidates[best_idx], int(radius)


class _RoutingTree:
    """Vantage point, bit mask and radius for each node. Node 1 is the root; node 2n is the inner child of node n."""

    def __init__(
        self, vantages: np.ndarray, bits: np.ndarray, radii: np.ndarray
    ) -> None:
        self.vantages = vantages
        self.bits = bits
        self.radii = radii

    def beyond(self, points: np.ndarray, nodes: np.ndarray | int) -> np.ndarray:
        """Return each point's distance to its node's vantage point minus the radius; positive means outside."""
        return (
            _hamming_distances(points & self.bits[nodes], self.vantages[nodes])
            - self.radii[nodes]
        )

    def shards_of(
        self, points: np.ndarray, max_distance: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Route each point to its primary shard and any later shards in range; return (points, shards, is_primary)."""
        nodes = np.ones(len(points), np.int64)
        is_primary = np.ones(len(points), bool)
        for _ in range(len(self.radii).bit_length() - 1):
            margins = self.beyond(points, nodes)
            search_radius = max_distance * (self.bits[nodes] == _ALL_BITS)
            inner = margins <= np.where(is_primary, 0, search_radius)
            outer = margins > -search_radius
            points = np.concatenate([points[inner], points[outer]])
            nodes = np.concatenate([2 * nodes[inner], 2 * nodes[outer] + 1])
            is_primary = np.concatenate(
                [is_primary[inner], (is_primary & (margins > 0))[outer]]
            )
        return points, nodes, is_primary


def _build_routing_tree(
    sample: np.ndarray, depth: int, tree_mask: np.uint64
) -> _RoutingTree:
    """Build a routing tree from a sample of fingerprints.

    Upper nodes split on `tree_mask`, falling back to all bits if the split is skewed, as in a large cluster of
    near-duplicates.
    """
    tree = _RoutingTree(
        np.zeros(1 << depth, np.uint64),
        np.full(1 << depth, _ALL_BITS),
        np.full(1 << depth, 32),
    )
    points_by_node = {1: sample}
    for node in range(1, 1 << depth):
        points = points_by_node.pop(node)
        for mask in (
            (tree_mask, _ALL_BITS)
            if node.bit_length() <= depth - OVERLAPPING_LEVELS
            else (_ALL_BITS,)
        ):
            if len(points) > 1:
                tree.bits[node], (tree.vantages[node], tree.radii[node]) = (
                    mask,
                    _best_split(points & mask),
                )
            is_outside = tree.beyond(points, node) > 0
            if len(points) <= 3 * is_outside.sum() <= 2 * len(points):
                break
        points_by_node[2 * node], points_by_node[2 * node + 1] = (
            points[~is_outside],
            points[is_outside],
        )
    return tree


def _route_to_shards(tops: Broadcast, max_distance: int, batches: Batches) -> Batches:
    for batch in batches:
        for tree_id, tree in enumerate(tops.value):
            points, nodes, is_primary = tree.shards_of(
                _as_uint64(batch["fingerprint"]), max_distance
            )
            partition_keys = {"tree": np.full(len(nodes), tree_id), "shard": nodes}
            yield pa.record_batch(
                {
                    **partition_keys,
                    "fingerprint": points.view(np.int64),
                    "at_home": is_primary,
                }
            )


def _search_shard(shard: pa.Table, max_distance: int) -> Iterator[np.ndarray]:
    """Yield close pairs that include one of this shard's primary points, as 2 x N arrays of bounded size."""
    queries = _as_uint64(shard["fingerprint"])
    is_primary = shard["at_home"].to_numpy()
    for points, query_indices in _iter_leaves(
        queries[is_primary], queries, max_distance
    ):
        for chunk in np.split(
            query_indices, range(_QUERIES_AT_ONCE, len(query_indices), _QUERIES_AT_ONCE)
        ):
            rows, columns = np.nonzero(
                np.bitwise_count(queries[chunk, None] ^ points) <= max_distance
            )
            left = queries[chunk[rows]]
            right = points[columns]
            # Drop self-matches and mirrored duplicates among this shard's primary points.
            if (keep_mask := ~is_primary[chunk[rows]] | (left < right)).any():
                yield np.stack([left[keep_mask], right[keep_mask]])


def _to_star_edges(pairs: np.ndarray) -> np.ndarray:
    """Return an edge from each non-root point to the minimum point (the root) of its connected component."""
    points, endpoints = np.unique(pairs.ravel(), return_inverse=True)
    roots, (src, dst) = np.arange(len(points)), endpoints.reshape(2, -1)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        roots = roots[roots]
    is_non_root = roots != np.arange(len(points))
    return np.stack([points[is_non_root], points[roots[is_non_root]]])


def _iter_leaves(
    points: np.ndarray, queries: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each leaf of a vantage-point tree over `points`, with the indices of the queries that may match in it."""
    stack = [(points, np.arange(len(queries)))]
    while stack:
        points, query_indices = stack.pop()
        if len(points) <= LEAF_POINTS:
            yield points, query_indices
            continue
        vantage, radius = _best_split(points)
        is_outside = _hamming_distances(points, vantage) > radius
        margins = _hamming_distances(queries[query_indices], vantage) - radius
        stack += [
            (points[~is_outside], query_indices[margins <= max_distance]),
            (points[is_outside], query_indices[margins > -max_distance]),
        ]
