"""Learn a partitioning of a vector space from a bounded sample.

Follows Dong, Indyk, Razenshteyn and Wagner, "Learning space partitions for nearest neighbor
search" (2020): split the sample's k-NN graph into balanced partitions with a small edge cut, then
train a classifier to extend those partitions to the whole space.
"""

from dataclasses import dataclass

import numpy as np

from admart.llm.adam import Adam

GRAPH_DEGREE = 10
ROW_BATCH_SIZE = 256
SMOOTHING_STEPS = 40
SWAP_STEPS = 20
HIDDEN_UNITS = 128
TRAINING_STEPS = 800
LEARNING_RATE = 0.003


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit L2 norm without overflow. Zero rows stay zero."""
    tiny = np.finfo(np.float64).tiny
    scaled = vectors / np.maximum(np.abs(vectors).max(axis=1, keepdims=True), tiny)
    return (
        scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), tiny)
    ).astype("f4")


def build_knn_graph(points: np.ndarray, degree: int = GRAPH_DEGREE) -> np.ndarray:
    """Return a matrix of nearest-neighbour row indices for each unit vector, including itself."""
    k = min(degree + 1, len(points))
    graph = np.empty((len(points), k), np.intp)
    for start in range(0, len(points), ROW_BATCH_SIZE):
        block = slice(start, start + ROW_BATCH_SIZE)
        graph[block] = np.argpartition(-points[block] @ points.T, k - 1, axis=1)[:, :k]
    return graph


def partition_graph(
    graph: np.ndarray, levels: int, rng: np.random.Generator
) -> np.ndarray:
    """Assign each node to one of 2^levels partitions whose sizes differ by at most one.

    Each level splits every partition at the median of a signal smoothed over its internal edges
    (approximate spectral bisection), then swaps nodes between the halves to reduce the edge cut.
    """
    sources = np.repeat(np.arange(len(graph)), graph.shape[1])
    edges = np.hstack([[sources, graph.ravel()], [graph.ravel(), sources]])
    partitions = np.zeros(len(graph), np.intp)
    for _ in range(levels):
        edges = edges[
            :, (partitions[edges[0]] == partitions[edges[1]]) & (edges[0] != edges[1])
        ]
        signal = _smooth_signal(edges, partitions, rng)
        in_upper_half = (
            2 * _rank_within_groups(partitions, signal)
            >= np.bincount(partitions)[partitions]
        )
        partitions = _refine_bisection(edges, 2 * partitions + in_upper_half, rng)
    return partitions


def _smooth_signal(
    edges: np.ndarray, partitions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    sizes = np.bincount(partitions)[partitions]
    degrees = np.bincount(edges[0], minlength=len(partitions))
    signal = rng.standard_normal(len(partitions))
    for _ in range(SMOOTHING_STEPS):
        signal = (signal + np.bincount(edges[0], signal[edges[1]], len(partitions))) / (
            degrees + 1
        )
        signal -= np.bincount(partitions, signal)[partitions] / sizes
    return signal


def _refine_bisection(
    edges: np.ndarray, partitions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Pair nodes of sibling partitions by descending gain and swap pairs with positive net gain."""
    for _ in range(SWAP_STEPS):
        is_cut = partitions[edges[0]] != partitions[edges[1]]
        gains = np.bincount(edges[0], 2.0 * is_cut - 1, len(partitions))
        # Freeze a random half of the nodes each step to stop neighbours from oscillating.
        gains = np.where(rng.random(len(partitions)) < 0.5, gains, -np.inf)
        ranks = _rank_within_groups(partitions, -gains)
        ranked_gains = np.full(((partitions.max() | 1) + 1, ranks.max() + 1), -np.inf)
        ranked_gains[partitions, ranks] = gains
        partitions = partitions ^ (gains + ranked_gains[partitions ^ 1, ranks] > 0)
    return partitions


def _rank_within_groups(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    order = np.lexsort((values, groups))
    ranks = np.empty(len(order), np.intp)
    ranks[order] = np.arange(len(order)) - np.searchsorted(groups[order], groups[order])
    return ranks


@dataclass(frozen=True)
class Router:
    """A one-hidden-layer classifier that predicts which partitions hold a vector's neighbours."""

    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, levels: int, seed: int = 0) -> "Router":
        """Learn 2^levels partitions, using each point's neighbours' partitions as soft labels."""
        rng = np.random.default_rng(seed)
        points = l2_normalise(sample)
        graph = build_knn_graph(points)
        partitions = partition_graph(graph, levels, rng)
        router = cls(
            rng.standard_normal((points.shape[1], HIDDEN_UNITS), np.float32),
            np.zeros(HIDDEN_UNITS, np.float32),
            np.zeros((HIDDEN_UNITS, 1 << levels), np.float32),
            np.zeros(1 << levels, np.float32),
        )
        optimiser = Adam(list(vars(router).values()), LEARNING_RATE)
        for batch in rng.integers(len(points), size=(TRAINING_STEPS, ROW_BATCH_SIZE)):
            optimiser.step(router._gradients(points[batch], partitions[graph[batch]]))
        return router

    @property
    def partition_count(self) -> int:
        return len(self.output_bias)

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        """Return a score per vector and partition, ignoring dimensions not seen in training."""
        pad_width = max(len(self.hidden) - vectors.shape[1], 0)
        points = l2_normalise(
            np.pad(vectors, ((0, 0), (0, pad_width)))[:, : len(self.hidden)]
        )
        return self._forward(points)[1]

    def _forward(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        activations = np.maximum(points @ self.hidden + self.hidden_bias, 0)
        return activations, activations @ self.output + self.output_bias

    def _gradients(
        self, points: np.ndarray, neighbour_partitions: np.ndarray
    ) -> list[np.ndarray]:
        activations, logits = self._forward(points)
        grad_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        grad_logits /= grad_logits.sum(axis=1, keepdims=True)
        rows = np.arange(len(points))[:, None]
        np.subtract.at(
            grad_logits, (rows, neighbour_partitions), 1 / neighbour_partitions.shape[1]
        )
        grad_hidden = grad_logits @ self.output.T * (activations > 0)
        return [
            points.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            activations.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]
