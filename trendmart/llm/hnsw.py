"""Hierarchical navigable small-world (HNSW) graph over the unit vectors of one shard.

Each layer is a flat array with a fixed number of neighbour slots per node. Nodes are expected in
random order, and layer l holds the first n / max_links^l of them, so node 0 is the entry point.
Searches and insertions are batched so that they can be vectorized. See Malkov and Yashunin,
"Efficient and robust approximate nearest neighbor search using hierarchical navigable small world
graphs", IEEE TPAMI 42, 2020.
"""

import numpy as np

from trendmart.llm.batches import (
    lengths_to_run_ids,
    concat_ranges,
    run_lengths,
    run_start_mask,
)
from trendmart.session import register_pickle_by_value

register_pickle_by_value(__name__)

EMPTY_SLOT = -1
BATCH_SIZE = 256
# A beam entry packs the distance bits, node id and expanded flag into an int that sorts by distance.
_EXPANDED_FLAG = 1
_NO_ENTRY = np.iinfo(np.int64).max
_NODE_MASK = (1 << 31) - 1
_BEAM_PER_EXPANSION = 20
_CACHE_BLOCK_ELEMENTS = 1 << 17


class Graph:
    """HNSW graph. ``layers[l][node]`` lists neighbours in layer l, padded with ``EMPTY_SLOT``."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors, self.layers = vectors, layers

    @classmethod
    def build(cls, vectors: np.ndarray, max_links: int, beam: int) -> "Graph":
        """Build a graph with ``max_links`` slots per node per layer, doubled in the base layer."""
        sizes = [len(vectors)]
        while sizes[-1] > max_links:
            sizes.append(sizes[-1] // max_links)
        max_degrees = [2 * max_links] + [max_links] * (len(sizes) - 1)
        graph = cls(
            vectors,
            [np.full(shape, EMPTY_SLOT, np.int32) for shape in zip(sizes, max_degrees)],
        )
        n_inserted = 1
        while n_inserted < len(vectors):
            end = min(
                n_inserted + BATCH_SIZE,
                2 * n_inserted,
                *(size for size in sizes if size > n_inserted)
            )
            graph._insert(np.arange(n_inserted, end), max_links, beam)
            n_inserted = end
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return up to ``beam`` neighbours per query, nearest first, padded with ``EMPTY_SLOT``."""
        entry_points = np.zeros((len(queries), 1), np.int64)
        for layer in self.layers[:0:-1]:
            entry_points = self._search_layer(layer, queries, entry_points, 1)
        return self._search_layer(self.layers[0], queries, entry_points, beam)

    def _insert(self, batch: np.ndarray, max_links: int, beam: int) -> None:
        vectors = self.vectors[batch]
        entry_points = np.zeros((len(batch), 1), np.int64)
        # Nodes in this batch are not reachable through the graph yet, so compare them directly.
        batch_neighbours = batch[
            np.argsort(-(vectors @ vectors.T), axis=1)[:, :max_links]
        ]
        batch_neighbours[batch_neighbours == batch[:, None]] = EMPTY_SLOT
        for layer in reversed(self.layers):
            in_layer = batch[-1] < len(layer)
            entry_points = self._search_layer(
                layer, vectors, entry_points[:, :1], beam if in_layer else 1
            )
            if in_layer:
                neighbours = self._select(
                    batch, np.hstack([entry_points, batch_neighbours]), max_links
                )
                layer[batch, : neighbours.shape[1]] = neighbours
                self._link_back(layer, batch, neighbours)

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Run a best-first search, expanding each beam's nearest unexpanded nodes until none remain.

        Wide beams expand several nodes per step to reduce the number of sorts.
        """
        # One flag per (query, node) pair. Each query's first flag is reserved for ``EMPTY_SLOT``.
        stride = len(layer) + 1
        unvisited = np.ones(len(queries) * stride, bool)
        unvisited[::stride] = False
        results = np.full((len(queries), beam_width), _NO_ENTRY)
        active = np.arange(len(queries))
        candidates = entry_points[None]
        beams = results
        while len(active):
            beam_entries = [beams]
            for nodes in candidates:
                flag_indices = nodes + (active * stride + 1)[:, None]
                positions = np.flatnonzero(unvisited.take(flag_indices))
                unvisited[flag_indices.take(positions)] = False
                node_ids = nodes.take(positions)
                query_ids = active.take(positions // nodes.shape[1])
                distance_bits = (
                    self._distances(node_ids, queries, query_ids)
                    .view(np.int32)
                    .astype(np.int64)
                )
                beam_entries.append(np.full(nodes.shape, _NO_ENTRY))
                beam_entries[-1].put(positions, distance_bits << 32 | node_ids << 1)
            beams = np.hstack(beam_entries)
            beams.sort(axis=1)
            beams = beams[:, :beam_width]

            is_unexpanded = beams.astype(np.uint8) & _EXPANDED_FLAG == 0
            is_active = is_unexpanded.any(axis=1)
            if not is_active.all():
                results[active[~is_active]] = beams[~is_active]
                active = active[is_active]
                beams = beams[is_active]
                is_unexpanded = is_unexpanded[is_active]
            # A fully expanded beam re-expands its first node, which yields no new candidates.
            rows, expanded = np.arange(len(active)), []
            for _ in range(max(beam_width // _BEAM_PER_EXPANSION, 1)):
                best = rows, is_unexpanded.argmax(axis=1)
                is_unexpanded[best] = False
                beams[best] |= _EXPANDED_FLAG
                expanded.append(beams[best] >> 1 & _NODE_MASK)
            candidates = layer.take(np.array(expanded), axis=0)
        return np.where(results == _NO_ENTRY, EMPTY_SLOT, results >> 1 & _NODE_MASK)

    def _distances(
        self, nodes: np.ndarray, points: np.ndarray, point_ids: np.ndarray
    ) -> np.ndarray:
        """Compute each node's squared distance to ``points[point_ids]`` in cache-sized blocks.

        Unlike a dot product, this still distinguishes near-duplicates in single precision.
        """
        distances = np.empty(len(nodes), np.float32)
        block_size = max(_CACHE_BLOCK_ELEMENTS // points.shape[1], 1)
        for start in range(0, len(nodes), block_size):
            block = slice(start, start + block_size)
            diffs = self.vectors.take(nodes[block], axis=0)
            diffs -= points.take(point_ids[block], axis=0)
            np.einsum("ij,ij->i", diffs, diffs, out=distances[block])
        return distances

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select up to ``count`` neighbours per node using the HNSW diversity heuristic.

        A candidate closer to a selected neighbour than to the node is pruned, and is only used to
        fill any remaining slots.
        """
        distances = self._distances(
            candidates.ravel(), self.vectors, nodes.repeat(candidates.shape[1])
        ).reshape(candidates.shape)
        distances[candidates == EMPTY_SLOT] = np.inf
        by_distance = np.arange(len(nodes))[:, None], np.argsort(distances, axis=1)
        candidates = candidates[by_distance]
        distances = distances[by_distance]

        # Put nodes on the last axis so that the loop over candidates works on contiguous rows.
        n_candidates = candidates.shape[1]
        occludes = np.empty((n_candidates, n_candidates, len(nodes)), bool)
        block_size = max(
            _CACHE_BLOCK_ELEMENTS // (n_candidates * self.vectors.shape[1]), 1
        )
        for start in range(0, len(nodes), block_size):
            block = slice(start, start + block_size)
            diffs = self.vectors.take(candidates[block], axis=0)
            diffs -= self.vectors[nodes[block], None]
            dot_products = diffs @ diffs.transpose(0, 2, 1).copy()
            occludes[:, :, block] = (
                distances[block, :, None] / 2 < dot_products
            ).transpose(1, 2, 0)
        is_pruned = (candidates == EMPTY_SLOT).T.copy()
        for i in range(n_candidates - 1):
            is_pruned[i + 1 :] |= occludes[i, i + 1 :] & ~is_pruned[i]
        selected = np.argsort(is_pruned.T, axis=1, kind="stable")[:, :count]
        return np.take_along_axis(candidates, selected, axis=1)

    def _link_back(
        self, layer: np.ndarray, batch: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add reverse links and reselect neighbours for nodes that exceed the maximum degree."""
        row, slot = np.nonzero(neighbours != EMPTY_SLOT)
        source, target = batch[row], neighbours[row, slot]
        is_new = (layer[target] != source[:, None]).all(axis=1)
        order = np.argsort(target[is_new], kind="stable")
        source = source[is_new][order]
        target = target[is_new][order]
        counts = run_lengths(run_start_mask(target))
        nodes = target[run_start_mask(target)]
        max_degree = layer.shape[1]
        incoming = np.full((len(nodes), counts.max(initial=0)), EMPTY_SLOT, np.int32)
        incoming[lengths_to_run_ids(counts), concat_ranges(0, counts)] = source

        merged_links = -np.sort(-np.hstack([layer[nodes], incoming]), axis=1)
        layer[nodes] = merged_links[:, :max_degree]
        degree = (merged_links != EMPTY_SLOT).sum(axis=1)
        overflow_rows = np.argsort(-degree)[: np.count_nonzero(degree > max_degree)]
        for start in range(0, len(overflow_rows), BATCH_SIZE):
            rows = overflow_rows[start : start + BATCH_SIZE]
            layer[nodes[rows]] = self._select(
                nodes[rows], merged_links[rows, : degree[rows[0]]], max_degree
            )
