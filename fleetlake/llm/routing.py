"""Learned space partitions for neighbour search (Dong, Indyk, Razenshteyn and Wagner, 2020).

The k-NN graph of a sample is split into balanced partitions with a small edge cut. A softmax
classifier then generalizes the partitioning to the whole space by predicting which partitions are
likely to contain a vector's neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

GRAPH_DEGREE = 10
ROWS_PER_BLOCK = 256
MAX_IMBALANCE = 0.1
REFINEMENT_PASSES = 5
TRAINING_STEPS = 400
TRAINING_BATCH_SIZE = 512
LEARNING_RATE = 0.05


@dataclass(frozen=True)
class Router:
    """A linear classifier that maps vectors to partitions."""

    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_partitions: int, seed: int = 0) -> Router:
        if num_partitions == 1:
            return cls(np.zeros((sample.shape[1], 1)), np.zeros(1))
        rng = np.random.default_rng(seed)
        mean = sample.mean(axis=0)
        scale = (sample - mean).std() or 1.0
        points = (sample - mean) / scale
        graph = build_knn_graph(points)
        assignments = partition_graph(points, graph, num_partitions, rng)
        weights = _train_softmax(
            points,
            np.column_stack((assignments, assignments[graph])),
            num_partitions,
            rng,
        )
        return cls(weights[:-1] / scale, weights[-1] - mean @ weights[:-1] / scale)

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Return the most probable partition for each vector."""
        return (vectors @ self.weights + self.bias).argmax(axis=1)

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partitions for each vector, in descending order of probability."""
        return np.argsort(-(vectors @ self.weights + self.bias), kind="stable")


def build_knn_graph(points: np.ndarray) -> np.ndarray:
    """Return the indices of each point's nearest neighbours, excluding the point itself."""
    degree = min(GRAPH_DEGREE, len(points) - 1)
    squared_norms = np.square(points).sum(axis=1)
    graph = np.empty((len(points), degree), np.int64)
    for start in range(0, len(points), ROWS_PER_BLOCK):
        block = slice(start, start + ROWS_PER_BLOCK)
        partial_distances = squared_norms - 2 * points[block] @ points.T
        np.fill_diagonal(partial_distances[:, block], np.inf)
        graph[block] = np.argpartition(partial_distances, degree - 1)[:, :degree]
    return graph


def partition_graph(
    points: np.ndarray, graph: np.ndarray, num_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign points to partitions by inertial bisection, then greedily reduce the edge cut.

    No move takes a partition's size further than ``MAX_IMBALANCE`` from the mean.
    """
    assignments = np.empty(len(points), np.int64)
    for partition, indices in enumerate(
        _bisect(points, np.arange(len(points)), num_partitions)
    ):
        assignments[indices] = partition

    src = np.arange(len(points)).repeat(graph.shape[1])
    dst = graph.ravel()
    nodes = np.concatenate((src, dst))
    neighbours = np.concatenate((dst, src))
    adjacency = np.split(
        neighbours[np.argsort(nodes, kind="stable")], np.cumsum(np.bincount(nodes))[:-1]
    )
    sizes = np.bincount(assignments, minlength=num_partitions)
    mean_size = len(points) / num_partitions
    for _ in range(REFINEMENT_PASSES):
        for node in rng.permutation(len(points)):
            current_partition = assignments[node]
            if sizes[current_partition] - 1 < mean_size * (1 - MAX_IMBALANCE):
                continue
            edge_counts = np.bincount(
                assignments[adjacency[node]], minlength=num_partitions
            )
            gains = (edge_counts - edge_counts[current_partition]) * (
                sizes + 1 <= mean_size * (1 + MAX_IMBALANCE)
            )
            if gains.max() > 0:
                assignments[node] = gains.argmax()
                sizes[current_partition] -= 1
                sizes[assignments[node]] += 1
    return assignments


def _bisect(
    points: np.ndarray, indices: np.ndarray, num_partitions: int
) -> list[np.ndarray]:
    if num_partitions == 1:
        return [indices]
    centred = points[indices] - points[indices].mean(axis=0)
    # Find the principal axis by power iteration, starting from the point farthest from the mean.
    projections = centred @ centred[np.square(centred).sum(axis=1).argmax()]
    for _ in range(10):
        projections = (
            centred @ (projections @ centred) / (np.linalg.norm(projections) or 1.0)
        )
    sorted_indices = indices[np.argsort(projections, kind="stable")]
    split = len(indices) * (num_partitions // 2) // num_partitions
    halves = (
        (sorted_indices[:split], num_partitions // 2),
        (sorted_indices[split:], num_partitions - num_partitions // 2),
    )
    return [
        partition
        for half, count in halves
        for partition in _bisect(points, half, count)
    ]


def _train_softmax(
    points: np.ndarray,
    neighbour_partitions: np.ndarray,
    num_partitions: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Fit a softmax classifier to the distribution of ``neighbour_partitions`` using Adam.

    Returns the weight matrix, with the bias as its last row.
    """
    inputs = np.column_stack((points, np.ones(len(points))))
    soft_labels = np.zeros((len(points), num_partitions))
    np.add.at(
        soft_labels,
        (np.arange(len(points))[:, None], neighbour_partitions),
        1 / neighbour_partitions.shape[1],
    )
    weights, first_moment, second_moment = np.zeros(
        (3, inputs.shape[1], num_partitions)
    )
    for step in range(1, TRAINING_STEPS + 1):
        batch = rng.integers(len(inputs), size=TRAINING_BATCH_SIZE)
        logits = inputs[batch] @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors = exp_logits / exp_logits.sum(axis=1, keepdims=True) - soft_labels[batch]
        gradient = inputs[batch].T @ errors / TRAINING_BATCH_SIZE + weights / len(
            inputs
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        learning_rate = LEARNING_RATE * (1 - step / TRAINING_STEPS)
        weights -= (
            learning_rate
            * first_moment
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
    return weights
