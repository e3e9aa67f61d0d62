"""Learn a partitioning of the vector space from a bounded sample of vectors.

The sample's k-NN graph is split into balanced partitions with a small edge cut, and a softmax
classifier is trained to predict which partitions contain a vector's neighbours (Dong et al.,
"Learning Space Partitions for Nearest Neighbor Search", 2020).
"""

from dataclasses import dataclass

import numpy as np

from tallyworks.llm.arrays import offsets_to_row_indices, runs

_ROWS_PER_MATMUL = 512
_SMOOTHING_STEPS = 40
_SWAP_STEPS = 10
_TRAINING_STEPS = 300
_BATCH_ROWS = 512


@dataclass(frozen=True)
class Router:
    """A linear softmax classifier over L2-normalised vectors. Dimensions beyond those seen in training are ignored."""

    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_bisections: int, num_neighbours: int = 10
    ) -> "Router":
        """Fit a router with ``2 ** num_bisections`` partitions."""
        if not num_bisections:
            return cls(np.zeros((0, 1)), np.zeros(1))
        rng = np.random.default_rng(0)
        graph = build_knn_graph(_l2_normalise(sample), num_neighbours)
        partition_ids = partition_graph(graph, num_bisections, rng)
        neighbourhood_labels = np.column_stack([partition_ids, partition_ids[graph]])
        return cls(
            *_fit_softmax(
                _l2_normalise(sample), neighbourhood_labels, 2**num_bisections, rng
            )
        )

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        shared_dims = min(vectors.shape[1], len(self.weights))
        return (
            _l2_normalise(vectors)[:, :shared_dims] @ self.weights[:shared_dims]
            + self.biases
        )

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partition ids for each vector, in descending order of probability."""
        return np.argsort(-self.logits(vectors), axis=1, kind="stable")


def build_knn_graph(vectors: np.ndarray, num_neighbours: int) -> np.ndarray:
    """Return the indices of each row's nearest neighbours by inner product, excluding the row itself."""
    vectors = vectors.astype(np.float32)
    neighbour_chunks = []
    for start in range(0, len(vectors), _ROWS_PER_MATMUL):
        scores = vectors[start : start + _ROWS_PER_MATMUL] @ vectors.T
        np.fill_diagonal(scores[:, start:], -np.inf)
        neighbour_chunks.append(
            np.argpartition(scores, -num_neighbours, axis=1)[:, -num_neighbours:].copy()
        )
    return np.concatenate(neighbour_chunks)


def partition_graph(
    graph: np.ndarray, num_bisections: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign each node a partition id by recursive bisection. Partition sizes differ by at most one.

    A random signal, smoothed along the edges, approximates each partition's Fiedler vector and is split at its
    median. Balanced swaps then refine the cut, moving nodes to the side that holds most of their neighbours.
    """
    num_nodes = len(graph)
    src = np.repeat(np.arange(num_nodes), graph.shape[1])
    dst = graph.ravel()
    src, dst, partition_ids = (
        np.append(src, dst),
        np.append(dst, src),
        np.zeros(num_nodes, np.int64),
    )
    for _ in range(num_bisections):
        is_internal = partition_ids[src] == partition_ids[dst]
        src, dst = src[is_internal], dst[is_internal]
        degrees = np.maximum(np.bincount(src, minlength=num_nodes), 1)
        sizes = np.bincount(partition_ids)
        signal = rng.standard_normal(num_nodes)
        for _ in range(_SMOOTHING_STEPS):
            signal += np.bincount(src, signal[dst], num_nodes) / degrees
            signal -= (np.bincount(partition_ids, signal) / sizes)[partition_ids]
        sides = _split_at_median(partition_ids, signal)
        for _ in range(_SWAP_STEPS):
            # Add a random bias towards each node's current side to stop neighbours from oscillating.
            sides = _split_at_median(
                partition_ids,
                np.bincount(src, sides[dst], num_nodes)
                + sides * rng.uniform(0, 3, num_nodes),
            )
        partition_ids = 2 * partition_ids + (sides > 0)
    return partition_ids


def _split_at_median(partition_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return -1 for the lower half of each partition's values and 1 for the upper half."""
    order = np.lexsort((values, partition_ids))
    offsets = runs(partition_ids[order])
    sides = np.empty(len(partition_ids))
    sides[order] = np.where(
        2 * np.arange(len(partition_ids))
        >= (offsets[:-1] + offsets[1:])[offsets_to_row_indices(offsets)],
        1,
        -1,
    )
    return sides


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _fit_softmax(
    points: np.ndarray, labels: np.ndarray, num_classes: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Fit softmax regression to each point's distribution of ``labels`` with AdaGrad, returning weights and biases."""
    mean = points.mean(axis=0)
    scale = max(points.std(axis=0).mean(), 1e-9)
    inputs = np.column_stack([(points - mean) / scale, np.ones(len(points))])
    weights = np.zeros((inputs.shape[1], num_classes))
    squared_gradient_sum = 1e-12
    for _ in range(_TRAINING_STEPS):
        batch = rng.integers(len(points), size=_BATCH_ROWS)
        logits = inputs[batch] @ weights
        errors = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors /= errors.sum(axis=1, keepdims=True)
        np.subtract.at(
            errors,
            (np.arange(_BATCH_ROWS)[:, None], labels[batch]),
            1 / labels.shape[1],
        )
        gradient = inputs[batch].T @ errors
        squared_gradient_sum += gradient**2
        weights -= 0.05 * gradient / np.sqrt(squared_gradient_sum)
    return weights[:-1] / scale, weights[-1] - mean @ weights[:-1] / scale
