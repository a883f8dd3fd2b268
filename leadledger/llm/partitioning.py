"""Learn a partitioning of a vector space from a bounded sample.

The sample's k-nearest-neighbour graph is split into balanced parts with a small edge cut. A classifier
is then trained to predict which parts contain a point's neighbours, extending the partitioning to the whole
space (Dong, Indyk, Razenshteyn and Wagner, "Learning space partitions for nearest neighbor search", 2020).
"""

from dataclasses import dataclass

import numpy as np

from leadledger.llm.batches import positions_in_runs
from leadledger.llm.descent import minimize_adam, softmax

GRAPH_NEIGHBOURS = 15

_SMOOTHING_STEPS = 40
_SWAP_STEPS = 30
_TRAINING_STEPS = 120


@dataclass(frozen=True)
class Router:
    """A softmax classifier that maps normalised vectors to partitions."""

    weights: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_partitions: int) -> "Router":
        """Partition the sample's k-NN graph and learn the fraction of each point's neighbours in each part."""
        inputs = _prepare_inputs(sample).astype(np.float32)
        graph = build_knn_graph(inputs[:, :-1])
        targets = (
            _count_neighbours_by_part(
                partition_graph(graph, num_partitions), graph, num_partitions
            ).astype(np.float32)
            / graph.shape[1]
        )

        def gradient(weights: np.ndarray) -> np.ndarray:
            return inputs.T @ (softmax(inputs @ weights) - targets) / len(inputs)

        return cls(
            minimize_adam(
                gradient,
                np.zeros((inputs.shape[1], num_partitions), np.float32),
                _TRAINING_STEPS,
                rate=0.5,
            )
        )

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partition ids for each vector, sorted by descending probability."""
        return np.argsort(
            -(_prepare_inputs(vectors) @ self.weights), axis=1, kind="stable"
        ).astype(np.int32)


def build_knn_graph(unit_vectors: np.ndarray) -> np.ndarray:
    """Return the indices of each point's nearest neighbours, including the point itself."""
    k = min(GRAPH_NEIGHBOURS, len(unit_vectors))
    blocks = np.array_split(unit_vectors, len(unit_vectors) // 256 + 1)
    neighbours = [
        np.argpartition(block @ unit_vectors.T, -k, axis=1)[:, -k:].copy()
        for block in blocks
    ]
    return np.concatenate(neighbours)


def partition_graph(graph: np.ndarray, num_parts: int) -> np.ndarray:
    """Assign nodes to balanced parts by recursive spectral bisection, then swap nodes to reduce the edge cut."""
    rng = np.random.default_rng(0)
    labels = np.zeros(len(graph), np.int64)
    stack = [(np.arange(len(graph)), 0, num_parts)]
    while stack:
        nodes, first_part, count = stack.pop()
        if count == 1:
            labels[nodes] = first_part
        elif len(nodes):
            lower, upper = np.split(
                nodes[_spectral_order(graph, nodes, rng)],
                [len(nodes) * (count // 2) // count],
            )
            stack += [
                (lower, first_part, count // 2),
                (upper, first_part + count // 2, count - count // 2),
            ]
    for _ in range(_SWAP_STEPS):
        _refine_by_swaps(labels, graph, num_parts, rng)
    return labels


def _spectral_order(
    graph: np.ndarray, nodes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return the indices that sort ``nodes`` along an approximate Fiedler vector.

    Repeatedly averaging noise over neighbours isolates this lowest-frequency mode, along which cuts are cheapest.
    """
    local_idx = np.full(len(graph), -1)
    local_idx[nodes] = np.arange(len(nodes))
    subgraph = local_idx[graph[nodes]]
    subgraph = np.where(subgraph >= 0, subgraph, np.arange(len(nodes))[:, None])
    values = rng.normal(size=len(nodes))
    for _ in range(_SMOOTHING_STEPS):
        values += values[subgraph].mean(axis=1)
        values -= values.mean()
    return np.argsort(values)


def _refine_by_swaps(
    labels: np.ndarray, graph: np.ndarray, num_parts: int, rng: np.random.Generator
) -> None:
    """Move nodes in place to the part with most of their neighbours, using pairwise swaps to preserve part sizes."""
    votes = _count_neighbours_by_part(labels, graph, num_parts) + rng.random(
        (len(labels), num_parts)
    )
    target_part = votes.argmax(axis=1)
    move_key = labels * num_parts + target_part
    order = np.lexsort(
        (votes[np.arange(len(labels)), labels] - votes.max(axis=1), move_key)
    )
    requested_moves = np.bincount(move_key, minlength=num_parts * num_parts)
    allowed_moves = np.minimum(
        requested_moves, requested_moves.reshape(num_parts, num_parts).T.ravel()
    )
    moved_nodes = order[
        positions_in_runs(requested_moves) < allowed_moves[move_key[order]]
    ]
    labels[moved_nodes] = target_part[moved_nodes]


def _count_neighbours_by_part(
    labels: np.ndarray, graph: np.ndarray, num_parts: int
) -> np.ndarray:
    """Count each node's neighbours in each part."""
    flat_idx = np.arange(len(graph))[:, None] * num_parts + labels[graph]
    return np.bincount(flat_idx.ravel(), minlength=len(graph) * num_parts).reshape(
        -1, num_parts
    )


def _prepare_inputs(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise the vectors and append a bias column. Max-abs scaling first avoids overflow and underflow."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    unit_vectors = scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
    return np.column_stack(
        [unit_vectors, np.full(len(vectors), vectors.shape[1] ** -0.5)]
    )
