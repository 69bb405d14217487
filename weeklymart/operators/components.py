"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

The number of iterations grows with the logarithm of a component's size rather than with its diameter. A node's
neighbours are only aggregated or joined, never collected in a single task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weeklymart.operators.joins import join_lookup
from weeklymart.sources.scratch import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def component_roots(undirected_edges: DataFrame) -> DataFrame:
    """Map each non-root `node` in a two-column edge list to its `root`, the smallest node in its component."""
    endpoint_cols = undirected_edges.columns
    edges = undirected_edges.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    edges = _compress_paths(edges.filter(F.col("high") != F.col("low")))
    while not _is_star_forest(edges):
        edges = _compress_paths(_small_star(materialize(_large_star(edges), "links")))
    return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return join_lookup(edges, min_neighbours, ["low"], "left").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = F.coalesce(F.nullif("low", "least"), "high")
    return (
        join_lookup(edges, _min_neighbours(edges), ["high"])
        .select(source_node, "least")
        .toDF("high", "low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    nodes = endpoints.groupBy("node").agg(
        F.count("*").alias("links"),
        F.bool_or(F.col("end") == "high").alias("has_lesser"),
    )
    return nodes.filter(F.col("has_lesser") & (F.col("links") > 1)).isEmpty()


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Compress paths within each Arrow batch and materialize the edges. Preserves components and saves iterations."""
    return materialize(
        edges.mapInArrow(_collapse_chains, edges.schema).distinct(), "links"
    )


def _collapse_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parents: dict = {}
        for edge in zip(
            batch["high"].to_pylist(), batch["low"].to_pylist(), strict=True
        ):
            low, high = sorted(_find_root(parents, node) for node in edge)
            if low != high:
                parents[high] = low
        yield pa.record_batch(
            [list(parents), [_find_root(parents, node) for node in parents]],
            batch.schema,
        )


def _find_root(parents: dict, node: object) -> object:
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node
