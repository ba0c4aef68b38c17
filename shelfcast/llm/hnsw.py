"""HNSW (hierarchical navigable small world) index over one shard's unit vectors, after Malkov and Yashunin (2018).

Insertions and searches are batched so that NumPy can vectorize them. The input vectors must be
shuffled, because each layer holds a prefix of the nodes in the layer below.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from shelfcast.llm.arrays import sizes_to_offsets, segment_ids, concat_ranges

NO_NODE = -1
NODE_BATCH_SIZE = 256
# A query with this many matches may be in a dense cluster larger than the beam, so its matches are expanded via edges.
_CROWD = 4
# Search uses quantized vectors. This tolerance is over eight standard deviations of the resulting cosine error.
_APPROXIMATION_TOLERANCE = 0.02
_QUERY_BLOCK_SIZE = 32
# A beam entry packs a distance, a node id and, in the lowest bit, a flag for whether the node has been expanded.
_EMPTY_SLOT = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Graph:
    """An HNSW graph. `layers` are adjacency lists padded with `NO_NODE`, ordered from the top to the base layer."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "Graph":
        """Build the graph, connecting each new node to `degree` of the `beam` nearest neighbours found.

        A node keeps at most `2 * degree` edges.
        """
        layer_sizes = [len(vectors)]
        graph = cls(vectors, [])
        while layer_sizes[0] > 2 * degree:
            layer_sizes.insert(0, layer_sizes[0] // degree)
        for size in layer_sizes:
            layer = np.full((size, 2 * degree), NO_NODE, np.int32)
            inserted = 0
            while inserted < size:
                nodes = np.arange(
                    inserted,
                    min(
                        inserted + min(max(inserted // 4, degree), NODE_BATCH_SIZE),
                        size,
                    ),
                )
                graph._insert(layer, nodes, degree, beam)
                inserted += len(nodes)
            graph.layers.append(layer)
        return graph

    def matches(
        self, queries: np.ndarray, threshold: float, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate nodes and a query-by-candidate mask of double-precision cosines that reach `threshold`."""
        if beam >= len(self.vectors):
            return np.arange(len(self.vectors)), queries @ self.vectors.T >= threshold
        queries_f32 = queries.astype(np.float32)
        nearest, cosines = self._search(
            self.layers[-1],
            queries_f32,
            self._descend(self.layers[:-1], queries_f32),
            beam,
        )
        is_close = cosines >= threshold - _APPROXIMATION_TOLERANCE
        is_dense = is_close.sum(axis=1) >= min(_CROWD, beam)
        visited = np.zeros(len(self.vectors), bool)
        nodes = [np.unique(nearest[is_close])]
        matches = []
        while True:
            visited[nodes[-1]] = True
            matches.append(queries @ self.vectors[nodes[-1]].T >= threshold)
            frontier = self._adjacent(nodes[-1][matches[-1][is_dense].any(axis=0)])
            if visited[frontier].all():
                return np.concatenate(nodes), np.hstack(matches)
            nodes.append(np.unique(frontier[~visited[frontier]]))

    @cached_property
    def _step(self) -> np.float32:
        return np.float32(np.abs(self.vectors).max() / 127)

    @cached_property
    def _rough(self) -> np.ndarray:
        """The vectors quantized to int8 with scale `_step`, so that much more of a shard fits in the CPU cache."""
        return np.rint(self.vectors / self._step).astype(np.int8)

    @cached_property
    def _inbound(self) -> tuple[np.ndarray, np.ndarray]:
        """The base layer's incoming edges in CSR form: source nodes sorted by target, and each target's offset."""
        sources, slots = np.nonzero(self.layers[-1] != NO_NODE)
        targets = self.layers[-1][sources, slots]
        return sources[np.argsort(targets)], sizes_to_offsets(
            np.bincount(targets, minlength=len(self.vectors))
        )

    def _adjacent(self, nodes: np.ndarray) -> np.ndarray:
        (sources, offsets), targets = self._inbound, self.layers[-1][nodes]
        return np.append(
            targets[targets != NO_NODE],
            sources[concat_ranges(offsets[nodes], np.diff(offsets)[nodes])],
        )

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        cosines = np.empty((*nodes.shape, 1), np.float32)
        for block in (
            slice(start, start + _QUERY_BLOCK_SIZE)
            for start in range(0, len(nodes), _QUERY_BLOCK_SIZE)
        ):
            np.matmul(
                self._rough.take(nodes[block], axis=0).astype(np.float32),
                queries[block, :, None],
                cosines[block],
            )
        return cosines[:, :, 0] * self._step

    def _descend(self, layers: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
        entry_points = np.zeros((len(queries), 1), np.int64)
        for layer in layers:
            entry_points, _ = self._search(layer, queries, entry_points, 1)
        return entry_points

    def _search(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run best-first search until each query's `beam` nearest nodes are expanded. Return them and their cosines."""
        beams = np.full((len(queries), beam), _EMPTY_SLOT)
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, NO_NODE] = True
        active = np.arange(len(queries))
        nodes = entry_points
        while len(active):
            distances = np.abs(1 - self._cosines(queries[active], nodes)).view(np.int32)
            # Most neighbours are farther than the worst beam entry and can never enter, so need not be marked visited.
            rows, slots = np.nonzero(distances < beams[active, -1:] >> 32)
            unvisited = ~visited[active[rows], nodes[rows, slots]]
            rows, slots = rows[unvisited], slots[unvisited]
            visited[active[rows], nodes[rows, slots]], counts = True, np.bincount(rows)
            merged = np.full((len(active), beam + counts.max(initial=0)), _EMPTY_SLOT)
            merged[:, :beam] = beams[active]
            merged[rows, concat_ranges(beam, counts)] = (
                distances[rows, slots].astype(np.int64) << 32 | nodes[rows, slots] << 1
            )
            merged = np.sort(merged, kind="stable")[:, :beam]
            nearest_unexpanded = (np.arange(len(active)), np.argmin(merged & 1, axis=1))
            entry = merged[nearest_unexpanded]
            merged[nearest_unexpanded] |= 1
            beams[active] = merged
            active = active[entry & 1 == 0]
            nodes = layer[(entry[entry & 1 == 0] & 0xFFFFFFFF) >> 1]
        filled = beams != _EMPTY_SLOT
        distances = (beams >> 32).astype(np.int32).view(np.float32)
        return np.where(filled, (beams & 0xFFFFFFFF) >> 1, NO_NODE), np.where(
            filled, 1 - distances, -np.inf
        )

    def _insert(
        self, layer: np.ndarray, nodes: np.ndarray, degree: int, beam: int
    ) -> None:
        # An upper layer can only supply entry points once all of its nodes have been inserted into this layer.
        upper_layers = [upper for upper in self.layers if len(upper) <= nodes[0]]
        queries = self.vectors[nodes].astype(np.float32)
        candidates = nodes[np.argsort(queries @ -queries.T)[:, : degree + 1]]
        if nodes[0]:
            candidates = np.hstack(
                [
                    candidates,
                    self._search(
                        layer, queries, self._descend(upper_layers, queries), beam
                    )[0],
                ]
            )
        selected = self._diverse(
            nodes,
            np.where(candidates == nodes[:, None], NO_NODE, candidates),
            degree,
            beam,
        )
        layer[nodes, : selected.shape[1]] = selected

        rows, slots = np.nonzero(selected != NO_NODE)
        targets, counts = np.unique(selected[rows, slots], return_counts=True)
        reverse_edges = np.full((len(targets), counts.max(initial=0)), NO_NODE)
        reverse_edges[segment_ids(counts), concat_ranges(0, counts)] = nodes[
            rows[np.argsort(selected[rows, slots])]
        ]
        edges = -np.sort(-np.hstack([layer[targets], reverse_edges]))
        over_limit = (edges != NO_NODE).sum(axis=1) > 2 * degree
        layer[targets] = np.where(over_limit[:, None], NO_NODE, edges[:, : 2 * degree])
        # Prune well below the degree limit, so that the next few edges do not trigger pruning again.
        pruned = self._diverse(
            targets[over_limit], edges[over_limit], 7 * degree // 4, 3 * degree
        )
        layer[targets[over_limit], : pruned.shape[1]] = pruned

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int, max_candidates: int
    ) -> np.ndarray:
        """Select `count` of each node's nearest candidates with the HNSW neighbour selection heuristic.

        A candidate is preferred if it is closer to the node than to any previously preferred candidate.
        """
        cosines = np.where(
            candidates == NO_NODE,
            -np.inf,
            self._cosines(self._rough[nodes] * self._step, candidates),
        )
        order = np.argsort(-cosines)[:, :max_candidates]
        candidates = np.take_along_axis(candidates, order, 1)
        cosines = np.take_along_axis(cosines, order, 1)
        vectors = self._rough.take(candidates, axis=0) * self._step
        dominates = vectors @ vectors.transpose(0, 2, 1) > cosines[:, None, :]
        dominated = candidates == NO_NODE
        for slot in range(candidates.shape[1]):
            dominated[:, slot + 1 :] |= (
                dominates[:, slot, slot + 1 :] & ~dominated[:, slot, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(dominated, kind="stable")[:, :count], 1
        )
