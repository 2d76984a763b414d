"""A hierarchical navigable small-world (HNSW) graph over one shard of unit vectors.

See Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using
Hierarchical Navigable Small World graphs" (2018). Searches and insertions are batched so that each
step is one vectorised operation. Points must be added in random order: each layer holds the
earliest points, which is then equivalent to assigning levels at random.
"""

from dataclasses import dataclass

import numpy as np

from chronomart.llm.arrays import concat_ranges

# Edges created per layer for a new point (M in the paper). A point stores up to twice as many, and
# each layer is smaller than the one below by this factor.
MAX_NEIGHBOURS = 16

BUILD_BEAM_WIDTH = 48

# Beam width in layers that are only used to find entry points for the layer below.
ROUTING_BEAM_WIDTH = 4

# Number of visited flags held in memory at once, across all queries in a batch.
VISITED_CELLS = 2**24

NO_NODE = -1

# One row per query: node ids, padded with NO_NODE, and their similarities, padded with -inf.
Beams = tuple[np.ndarray, np.ndarray]


@dataclass
class Graph:
    """An index of the first ``size`` points; ``layers`` holds adjacency lists, bottom first."""

    points: np.ndarray
    layers: list[np.ndarray]
    size: int

    def search(self, queries: np.ndarray, beam_width: int) -> Beams:
        """Return the ``beam_width`` approximate nearest neighbours of each query.

        The search is exact if ``beam_width`` is at least the graph size.
        """
        if beam_width >= self.size:
            all_nodes = np.tile(np.arange(self.size), (len(queries), 1))
            return all_nodes, queries @ self.points[: self.size].T
        batch_size = max(VISITED_CELLS // self.size, 1)
        widths = [beam_width] + [ROUTING_BEAM_WIDTH] * (len(self.layers) - 1)
        starts = range(0, max(len(queries), 1), batch_size)
        results = [
            self.descend(queries[start : start + batch_size], widths)[0]
            for start in starts
        ]
        return tuple(map(np.concatenate, zip(*results)))

    def descend(self, queries: np.ndarray, widths: list[int]) -> list[Beams]:
        """Search each layer from the results of the one above; return all results, bottom first."""
        beams = (np.zeros((len(queries), 1), np.int32), queries @ self.points[:1].T)
        results = []
        for layer, width in zip(self.layers[::-1], widths[::-1]):
            beams = self._search_layer(layer[: self.size], queries, beams, width)
            results.append(beams)
        return results[::-1]

    def _search_layer(
        self, layer: np.ndarray, queries: np.ndarray, entry_points: Beams, width: int
    ) -> Beams:
        """Run beam search, expanding each beam's best unexpanded node until none remain."""
        nodes, scores = _best(
            _concat_beams(entry_points, _empty_beams(len(queries), width)), width
        )
        active = np.arange(len(queries))
        # NO_NODE indexes the extra column, so padding always counts as visited and expanded.
        visited, expanded = np.zeros((2, len(queries), len(layer) + 1), bool)
        visited[active[:, None], nodes] = visited[:, NO_NODE] = expanded[:, NO_NODE] = (
            True
        )
        while True:
            frontier_scores = np.where(
                expanded[active[:, None], nodes[active]], -np.inf, scores[active]
            )
            has_candidates = frontier_scores.max(axis=1) > -np.inf
            active = active[has_candidates]
            best_columns = frontier_scores.argmax(axis=1)[has_candidates]
            if not len(active):
                return nodes, scores
            expanded[active, nodes[active, best_columns]] = True
            neighbours = layer[nodes[active, best_columns]]
            rows, columns = np.nonzero(~visited[active[:, None], neighbours])
            query_indices = active[rows]
            new_nodes = neighbours[rows, columns]
            visited[query_indices, new_nodes] = True
            neighbour_scores = np.full(neighbours.shape, -np.inf, np.float32)
            neighbour_scores[rows, columns] = rowwise_dot(
                queries, query_indices, self.points, new_nodes
            )
            merged = _concat_beams(
                (nodes[active], scores[active]), (neighbours, neighbour_scores)
            )
            nodes[active], scores[active] = _best(merged, width)


class GraphBuilder:
    """Builds a graph in batches: ``candidates`` finds neighbours, and ``add`` connects to them."""

    def __init__(self, first_point: np.ndarray, capacity: int):
        layer_sizes = [capacity]
        while layer_sizes[-1] > 2 * MAX_NEIGHBOURS:
            layer_sizes.append(layer_sizes[-1] // MAX_NEIGHBOURS)
        self._links = [_empty_beams(size, 2 * MAX_NEIGHBOURS) for size in layer_sizes]
        points = np.zeros((capacity, len(first_point)), np.float32)
        points[0] = first_point
        self.graph = Graph(points, [nodes for nodes, _ in self._links], size=1)

    def candidates(self, points: np.ndarray) -> list[Beams]:
        has_capacity = [len(layer) > self.graph.size for layer in self.graph.layers]
        return self.graph.descend(
            points,
            [BUILD_BEAM_WIDTH if x else ROUTING_BEAM_WIDTH for x in has_capacity],
        )

    def add(self, points: np.ndarray, candidates: list[Beams]) -> None:
        graph, start = self.graph, self.graph.size
        graph.points[start : start + len(points)] = points
        graph.size += len(points)
        for edges, (nodes, scores) in zip(self._links, candidates):
            new_nodes = np.arange(start, min(graph.size, len(edges[0])), dtype=np.int32)
            if not len(new_nodes):
                break
            # Compare points within the batch directly, as they were not in the graph when searched.
            batch_scores = graph.points[new_nodes] @ graph.points[new_nodes].T
            np.fill_diagonal(batch_scores, -np.inf)
            batch_beams = (
                np.where(batch_scores > -np.inf, new_nodes, NO_NODE),
                batch_scores,
            )
            nearest = _best(
                _concat_beams(
                    (nodes[: len(new_nodes)], scores[: len(new_nodes)]), batch_beams
                ),
                BUILD_BEAM_WIDTH,
            )
            targets, similarities = self._diverse(*nearest)
            (
                edges[0][new_nodes, :MAX_NEIGHBOURS],
                edges[1][new_nodes, :MAX_NEIGHBOURS],
            ) = (targets, similarities)
            has_edge = targets != NO_NODE
            _add_reverse_edges(
                edges,
                targets[has_edge],
                new_nodes[np.nonzero(has_edge)[0]],
                similarities[has_edge],
            )

    def _diverse(self, nodes: np.ndarray, scores: np.ndarray) -> Beams:
        """Select neighbours, preferring those nearer the new point than any already selected."""
        nodes, scores = _take_beam_columns((nodes, scores), np.argsort(-scores, axis=1))
        vectors = self.graph.points[nodes]
        occludes = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        selected = nodes != NO_NODE
        for column in range(nodes.shape[1] - 1):
            selected[:, column + 1 :] &= ~(
                selected[:, column, None] & occludes[:, column, column + 1 :]
            )
        return _take_beam_columns(
            (nodes, scores),
            np.argsort(~selected, axis=1, kind="stable")[:, :MAX_NEIGHBOURS],
        )


def rowwise_dot(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
):
    """Compute dot products of ``left[left_rows]`` and ``right[right_rows]`` in cache-sized chunks."""
    dots = np.empty(len(left_rows), left.dtype)
    chunk_size = max(2**16 // left.shape[1], 1)
    for start in range(0, len(left_rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        dots[chunk] = np.einsum(
            "ij,ij->i", left.take(left_rows[chunk], 0), right.take(right_rows[chunk], 0)
        )
    return dots


def _add_reverse_edges(
    edges: Beams, targets: np.ndarray, sources: np.ndarray, scores: np.ndarray
) -> None:
    """Add edges from targets back to sources, keeping each target's most similar neighbours."""
    new_edges = np.flatnonzero((edges[0][targets] != sources[:, None]).all(axis=1))
    order = new_edges[np.argsort(targets[new_edges], kind="stable")]
    unique_targets, rows, counts = np.unique(
        targets[order], return_inverse=True, return_counts=True
    )
    candidates = _empty_beams(len(unique_targets), counts.max(initial=0))
    columns = concat_ranges(0, counts)
    candidates[0][rows, columns], candidates[1][rows, columns] = (
        sources[order],
        scores[order],
    )
    existing = edges[0][unique_targets], edges[1][unique_targets]
    edges[0][unique_targets], edges[1][unique_targets] = _best(
        _concat_beams(existing, candidates), 2 * MAX_NEIGHBOURS
    )


def _empty_beams(n_rows: int, width: int) -> Beams:
    return np.full((n_rows, width), NO_NODE, np.int32), np.full(
        (n_rows, width), -np.inf, np.float32
    )


def _concat_beams(left: Beams, right: Beams) -> Beams:
    return np.hstack([left[0], right[0]]), np.hstack([left[1], right[1]])


def _take_beam_columns(beams: Beams, columns: np.ndarray) -> Beams:
    flat_indices = columns + np.arange(len(columns))[:, None] * beams[0].shape[1]
    return beams[0].take(flat_indices), beams[1].take(flat_indices)


def _best(beams: Beams, width: int) -> Beams:
    return _take_beam_columns(
        beams, np.argpartition(-beams[1], width - 1, axis=1)[:, :width]
    )
