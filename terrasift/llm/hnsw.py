"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) for inner-product search on one shard.

All edges are stored in one flat array, with a fixed number of slots per node and layer. Nodes are numbered by
descending level, so each layer holds a prefix of them and node 0 is the entry point. Searches run in batches, which
vectorises the inner loops of both insertion and querying.
"""

from __future__ import annotations

import numpy as np

from terrasift.llm.hashing import concat_ranges

NO_NODE = -1

# The number of searches per batch, and how many of its best unexpanded nodes each search expands per step.
BATCH_SIZE = 256
_EXPLORED_PER_STEP = 4


def sample_levels(n_nodes: int, degree: int) -> np.ndarray:
    """Sample node levels in descending order, so that each layer has about 1/``degree`` of the nodes of the one below."""
    return np.sort(np.random.default_rng(0).geometric(1 - 1 / degree, n_nodes) - 1)[
        ::-1
    ]


class HnswGraph:
    def __init__(
        self,
        vectors: np.ndarray,
        levels: np.ndarray,
        degree: int,
        slots: np.ndarray | None = None,
    ):
        """Create a graph with the edges in ``slots``, if given. The base layer has ``2 * degree`` slots per node."""
        self.vectors = _to_scaled_float32(vectors, np.abs(vectors).max())
        self.degree = degree
        self.n_slots = degree * (levels + 2)
        self.slots = (
            np.full(self.n_slots.sum(), NO_NODE, np.int32) if slots is None else slots
        )
        self.levels = levels
        self._first_slots = np.cumsum(self.n_slots) - self.n_slots
        # Visited table: per query and node, the stamp of the last search to visit it. The last column is for NO_NODE.
        self._met = np.zeros((BATCH_SIZE, len(vectors) + 1), np.uint8)
        self._stamp = 0

    def build(self, beam_width: int) -> None:
        """Insert all nodes, in batches no larger than the graph built so far."""
        n_inserted = 1
        while n_inserted < len(self.vectors):
            batch = np.arange(
                n_inserted,
                min(n_inserted + min(n_inserted, BATCH_SIZE), len(self.vectors)),
            )
            entry_points = np.zeros((len(batch), 1), np.int32)
            for layer in range(self.levels[0], -1, -1):
                new_nodes = batch[self.levels[batch] >= layer]
                entry_points = self._walk(
                    self.vectors[batch],
                    entry_points,
                    layer,
                    beam_width if len(new_nodes) else 1,
                )
                if len(new_nodes):
                    self._insert(new_nodes, entry_points[: len(new_nodes)], layer)
            n_inserted += len(batch)

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return the best ``beam_width`` nodes found for up to ``BATCH_SIZE`` queries, unordered and ``NO_NODE``-padded."""
        queries = _to_scaled_float32(
            queries, np.abs(queries).max(axis=1, keepdims=True)
        )
        entry_points = np.zeros((len(queries), 1), np.int32)
        for layer in range(self.levels[0], -1, -1):
            entry_points = self._walk(
                queries,
                entry_points,
                layer,
                min(beam_width, _EXPLORED_PER_STEP) if layer else beam_width,
            )
        return entry_points

    def _places(self, nodes: np.ndarray, layer: int) -> np.ndarray:
        """Return the indices into ``slots`` of the neighbours of ``nodes`` in ``layer``."""
        layer_offsets = np.arange(
            self.degree * (layer + 1) if layer else 0, self.degree * (layer + 2)
        )
        return self._first_slots[nodes][..., None] + layer_offsets

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        scores = np.matmul(self.vectors.take(nodes, axis=0), queries[:, :, None])[
            :, :, 0
        ]
        scores[nodes == NO_NODE] = -np.inf
        return scores

    def _walk(
        self, queries: np.ndarray, entry_points: np.ndarray, layer: int, beam_width: int
    ) -> np.ndarray:
        """Run best-first search on one layer until each query's best ``beam_width`` nodes have all been expanded."""
        nodes = np.pad(
            entry_points,
            ((0, 0), (0, beam_width - entry_points.shape[1])),
            constant_values=NO_NODE,
        )
        scores = self._scores(queries, nodes)
        is_unexpanded = nodes != NO_NODE
        # Use a new stamp instead of clearing the visited table, so that the cost does not grow with the graph size.
        visited, stamp = self._met, self._next_stamp()
        visited[:, NO_NODE] = stamp
        np.put_along_axis(visited[: len(nodes)], nodes, stamp, axis=1)

        while len(active := np.flatnonzero(is_unexpanded.any(axis=1))):
            neighbour_lists = []
            for beam_idx in _top_k_indices(
                np.where(is_unexpanded[active], scores[active], -np.inf),
                _EXPLORED_PER_STEP,
            ).T:
                neighbours = self.slots[
                    self._places(np.maximum(nodes[active, beam_idx], 0), layer)
                ]
                neighbours[
                    (visited[active[:, None], neighbours] == stamp)
                    | ~is_unexpanded[active, beam_idx, None]
                ] = NO_NODE
                visited[active[:, None], neighbours] = stamp
                is_unexpanded[active, beam_idx] = False
                neighbour_lists.append(neighbours)
            candidates = np.sort(np.hstack(neighbour_lists), axis=1)
            candidates = candidates[:, (candidates != NO_NODE).any(axis=0)]
            all_scores = np.hstack(
                [scores[active], self._scores(queries[active], candidates)]
            )
            top_k = _top_k_indices(all_scores, beam_width)
            scores[active] = np.take_along_axis(all_scores, top_k, axis=1)
            nodes[active] = np.take_along_axis(
                np.hstack([nodes[active], candidates]), top_k, axis=1
            )
            is_unexpanded[active] = np.take_along_axis(
                np.hstack([is_unexpanded[active], candidates != NO_NODE]), top_k, axis=1
            )
        return nodes

    def _next_stamp(self) -> int:
        if self._stamp == np.iinfo(self._met.dtype).max:
            self._met[:] = self._stamp = 0
        self._stamp += 1
        return self._stamp

    def _insert(
        self, batch: np.ndarray, search_results: np.ndarray, layer: int
    ) -> None:
        """Link each new node to ``degree`` of its search results or earlier batch nodes, and add the reverse edges."""
        candidates = np.hstack(
            [search_results, np.where(batch < batch[:, None], batch, NO_NODE)]
        )
        nearest = _top_k_indices(
            self._scores(self.vectors[batch], candidates), search_results.shape[1]
        )
        neighbours = self._choose(
            batch, np.take_along_axis(candidates, nearest, axis=1), self.degree
        )
        self.slots[self._places(batch, layer)[:, : neighbours.shape[1]]] = neighbours

        rows, columns = np.nonzero(neighbours != NO_NODE)
        order = np.argsort(neighbours[rows, columns], kind="stable")
        targets, counts = np.unique(neighbours[rows, columns], return_counts=True)
        reverse_edges = np.full((len(targets), counts.max()), NO_NODE, np.int32)
        reverse_edges[
            np.repeat(np.arange(len(targets)), counts), concat_ranges(counts)
        ] = batch[rows[order]]
        # Group targets with similar numbers of reverse edges, so that one hub node does not widen all the arrays.
        for group in np.array_split(np.argsort(counts), -(-len(targets) // BATCH_SIZE)):
            slot_indices = self._places(targets[group], layer)
            candidates = np.sort(
                np.hstack(
                    [
                        self.slots[slot_indices],
                        reverse_edges[group, : counts[group].max()],
                    ]
                ),
                axis=1,
            )[:, ::-1]
            capacity = slot_indices.shape[1]
            needs_pruning = candidates[:, capacity] != NO_NODE
            candidates[needs_pruning, :capacity] = self._choose(
                targets[group][needs_pruning], candidates[needs_pruning], capacity
            )
            self.slots[slot_indices] = candidates[:, :capacity]

    def _choose(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select neighbours closer to the node than to any better selected one, then backfill with the nearest.

        This heuristic diversifies edge directions, so tight clusters stay connected to the rest of the graph.
        """
        scores = self._scores(self.vectors[nodes], candidates)
        order = np.argsort(-scores, axis=1, kind="stable")
        candidates = np.take_along_axis(candidates, order, axis=1)
        scores = np.take_along_axis(scores, order, axis=1)
        vectors = self.vectors.take(candidates, axis=0)
        dominates = np.matmul(vectors, vectors.transpose(0, 2, 1)) > scores[:, None, :]
        is_pruned = candidates == NO_NODE
        for rank in range(candidates.shape[1] - 1):
            is_pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~is_pruned[:, rank, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(is_pruned, axis=1, kind="stable")[:, :count], axis=1
        )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores in each row, unordered."""
    return np.argpartition(-scores, min(k, scores.shape[1]) - 1, axis=1)[:, :k]


def _to_scaled_float32(vectors: np.ndarray, max_abs: np.ndarray) -> np.ndarray:
    """Scale before casting to float32, which preserves the ranking of inner products and prevents overflow."""
    return (vectors / max_abs).astype(np.float32)
