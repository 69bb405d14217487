"""Learn a space partitioning from a sample of vectors (Dong, Indyk, Razenshteyn and Wagner, ICLR 2020).

The sample's k-NN graph is split into balanced partitions with a small edge cut. A softmax classifier is then trained
to predict which partitions contain a vector's neighbours. Partitions can be subdivided in the same way.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

GRAPH_DEGREE = 10
# Maximum size of a graph partition, as a multiple of the mean partition size.
MAX_IMBALANCE = 1.1
REFINEMENT_ITERATIONS = 30
TRAINING_STEPS, LEARNING_RATE = 100, 0.1
_BATCH_ROWS = 512


@dataclass(frozen=True)
class Router:
    """A softmax classifier over standardised vectors, with one column of `weights` per partition."""

    centre: np.ndarray
    scale: float
    weights: np.ndarray

    @property
    def parts(self) -> int:
        return self.weights.shape[1]

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return the most probable partition for each vector."""
        return self._logits(vectors).argmax(axis=1)

    def log_probabilities(self, vectors: np.ndarray) -> np.ndarray:
        """Return, for each vector, the log probability that each partition contains its neighbours."""
        logits = self._logits(vectors)
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))

    def _logits(self, vectors: np.ndarray) -> np.ndarray:
        return _design_matrix(vectors, self.centre, self.scale) @ self.weights


class NestedRouter:
    """A two-level router with one `inner` router per `top` partition. Leaf partitions are numbered consecutively."""

    def __init__(self, top: Router, inner: list[Router]) -> None:
        self.top, self.inner = top, inner
        *self.firsts, self.parts = np.cumsum(
            [0, *(router.parts for router in inner)]
        ).tolist()

    def home(self, vectors: np.ndarray) -> np.ndarray:
        top_parts = self.top.home(vectors)
        leaf_parts = np.zeros(len(vectors), np.int64)
        for part in np.unique(top_parts):
            leaf_parts[top_parts == part] = self.firsts[part] + self.inner[part].home(
                vectors[top_parts == part]
            )
        return leaf_parts

    def log_probabilities(self, vectors: np.ndarray) -> np.ndarray:
        branches = zip(self.top.log_probabilities(vectors).T, self.inner, strict=True)
        return np.hstack(
            [
                top_logp[:, None] + router.log_probabilities(vectors)
                for top_logp, router in branches
            ]
        )


def fit_router(sample: np.ndarray, parts: int, seed: int = 0) -> Router:
    """Partition the k-NN graph of `sample` and train a router to predict the partitions of each row's neighbours.

    The rows of `sample` must be distinct.
    """
    centre = np.median(sample, axis=0)
    scale = (
        np.median(np.linalg.norm(sample - centre, axis=1)) / math.sqrt(sample.shape[1])
        or 1.0
    )
    features = _design_matrix(sample, centre, scale).astype(np.float32)
    graph = build_knn_graph(features, GRAPH_DEGREE)
    labels = partition_graph(features, graph, parts, np.random.default_rng(seed))
    neighbourhood_labels = np.column_stack([labels, labels[graph]])
    soft_labels = (
        _count_labels_per_node(
            np.arange(len(sample))[:, None], neighbourhood_labels, len(sample), parts
        )
        / neighbourhood_labels.shape[1]
    )
    return Router(
        centre,
        float(scale),
        _fit_softmax(features, soft_labels.astype(np.float32)).astype(np.float64),
    )


def build_knn_graph(points: np.ndarray, degree: int) -> np.ndarray:
    """Return the indices of each point's `degree` nearest neighbours, excluding the point itself."""
    degree = min(degree, len(points) - 1)
    sq_norms = (points**2).sum(axis=1)
    batches = []
    for start in range(0, len(points), _BATCH_ROWS):
        distances = sq_norms - 2 * points[start : start + _BATCH_ROWS] @ points.T
        np.fill_diagonal(distances[:, start:], np.inf)
        batches.append(np.argpartition(distances, degree, axis=1)[:, :degree].copy())
    return np.concatenate(batches)


def partition_graph(
    points: np.ndarray, graph: np.ndarray, parts: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign each node a partition by recursive PCA bisection, refined by size-constrained label propagation."""
    labels = _bisect_recursively(points, parts)
    nodes = np.arange(len(points))
    capacity = math.ceil(MAX_IMBALANCE * len(points) / parts)
    for _ in range(REFINEMENT_ITERATIONS):
        edge_counts = _count_labels_per_node(
            nodes[:, None], labels[graph], len(nodes), parts
        )
        edge_counts += _count_labels_per_node(graph, labels[:, None], len(nodes), parts)
        best_labels = edge_counts.argmax(axis=1)
        gains = edge_counts[nodes, best_labels] - edge_counts[nodes, labels]
        # Move only a random subset of nodes: updating all at once would make neighbours swap partitions.
        candidates = np.flatnonzero((gains > 0) & (rng.random(len(nodes)) < 0.5))
        part_sizes = np.bincount(labels, minlength=parts)
        for node in candidates[np.argsort(-gains[candidates], kind="stable")].tolist():
            if part_sizes[best_labels[node]] < capacity:
                part_sizes[labels[node]] -= 1
                part_sizes[best_labels[node]] += 1
                labels[node] = best_labels[node]
    return labels


def _design_matrix(vectors: np.ndarray, centre: np.ndarray, scale: float) -> np.ndarray:
    return np.column_stack(
        [np.clip((vectors - centre) / scale, -100, 100), np.ones(len(vectors))]
    )


def _bisect_recursively(points: np.ndarray, parts: int) -> np.ndarray:
    labels = np.zeros(len(points), np.int64)
    if parts > 1 and len(points) > 1:
        centred = points - points.mean(axis=0)
        left_parts = parts // 2
        order = np.argsort(
            centred @ np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1],
            kind="stable",
        )
        left, right = np.split(order, [len(points) * left_parts // parts])
        labels[left], labels[right] = _bisect_recursively(
            points[left], left_parts
        ), left_parts + _bisect_recursively(points[right], parts - left_parts)
    return labels


def _count_labels_per_node(
    nodes: np.ndarray, labels: np.ndarray, node_count: int, parts: int
) -> np.ndarray:
    return np.bincount(
        (nodes * parts + labels).ravel(), minlength=node_count * parts
    ).reshape(node_count, parts)


def _fit_softmax(features: np.ndarray, soft_labels: np.ndarray) -> np.ndarray:
    """Fit softmax weights by minimising cross-entropy, using Adam with linear learning rate decay."""
    weights, first_moment, second_moment = np.zeros(
        (3, features.shape[1], soft_labels.shape[1]), np.float32
    )
    for step in range(1, TRAINING_STEPS + 1):
        logits = features @ weights
        exp_logits = np.exp(np.maximum(logits - logits.max(axis=1, keepdims=True), -30))
        gradient = (
            features.T
            @ (exp_logits / exp_logits.sum(axis=1, keepdims=True) - soft_labels)
            / len(features)
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        lr = LEARNING_RATE * (1 - (step - 1) / TRAINING_STEPS)
        weights = weights - lr * first_moment / (1 - 0.9**step) / (
            np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
        )
    return weights
