"""Range search for all vectors in a shard that meet a cosine similarity threshold for each query.

HNSW graphs perform poorly on dense clusters of near-duplicate vectors, which also have too many
pairs to enumerate. A vector very close to an existing node is therefore assigned to that node's
*ball* instead of being inserted as a new node. The triangle inequality on angles then accepts or
prunes most balls as a whole, and members are only compared individually when it is inconclusive.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from chronomart.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    slice_by_weight,
    concat_ranges,
)
from chronomart.llm.hnsw import MAX_NEIGHBOURS, Graph, GraphBuilder, rowwise_dot

INITIAL_BEAM_WIDTH = 16
INSERTS_PER_BATCH = 512
AUDIT_QUERIES = 256

# Number of pairs held in memory at a time.
PAIRS_PER_BATCH = 2**20

# Rounding tolerances for double-precision angles and single-precision cosines.
ANGLE_MARGIN = 1e-6
COSINE_MARGIN = 1e-4


@dataclass
class ShardIndex:
    """Range search index over one shard's vectors.

    Vector ``i`` belongs to ball ``balls[i]``; ball ``b`` is centred on vector ``centres[b]``.
    """

    vectors: np.ndarray
    threshold: float
    centres: np.ndarray
    balls: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, threshold: float) -> "ShardIndex":
        """Index vectors, which must be in random order. All pairs in a ball meet the threshold."""
        unit_vectors = _normalise_vectors(vectors).astype(np.float32)
        ball_threshold = np.cos(np.arccos(threshold) / 2) + COSINE_MARGIN
        builder = GraphBuilder(unit_vectors[0], len(unit_vectors))
        graph = builder.graph
        balls = np.zeros(len(unit_vectors), np.int64)
        centres = [[0]]
        num_indexed = 1
        while num_indexed < len(unit_vectors):
            batch = np.arange(
                num_indexed,
                min(
                    num_indexed + min(num_indexed, INSERTS_PER_BATCH), len(unit_vectors)
                ),
            )
            candidates = builder.candidates(unit_vectors[batch])
            nodes, scores = candidates[0]
            balls[batch] = nodes[np.arange(len(batch)), scores.argmax(axis=1)]
            unassigned = np.flatnonzero(scores.max(axis=1) < ball_threshold)
            leaders = _assign_leaders(unit_vectors[batch[unassigned]], ball_threshold)
            unique_leaders, assignments = np.unique(leaders, return_inverse=True)
            balls[batch[unassigned]], new_centres = (
                graph.size + assignments,
                unassigned[unique_leaders],
            )
            builder.add(
                unit_vectors[batch[new_centres]],
                [(ids[new_centres], values[new_centres]) for ids, values in candidates],
            )
            centres.append(batch[new_centres])
            num_indexed += len(batch)
        layers = [layer[: graph.size] for layer in graph.layers]
        return cls(vectors, threshold, np.concatenate(centres), balls, layers)

    def audited_beam(self, queries: np.ndarray, min_recall: float) -> tuple[int, float]:
        """Double the beam width until recall reaches ``min_recall``; return the width and recall.

        Recall is measured against brute force on two samples, and both must pass. One is drawn from
        the queries. Since those may have very few matches, the other consists of synthetic probes
        placed just inside the threshold around the shard's own vectors.
        """
        rng = np.random.default_rng(len(queries))
        sample = queries[rng.permutation(len(queries))[:AUDIT_QUERIES]]
        audits = [
            (audit_queries, self._true_pairs(audit_queries))
            for audit_queries in (sample, self._probes(rng))
        ]
        beam_width = INITIAL_BEAM_WIDTH
        while True:
            recall = min(
                self._recall(audit_queries, ground_truth, beam_width)
                for audit_queries, ground_truth in audits
            )
            if recall >= min_recall or beam_width >= len(self.centres):
                return beam_width, recall
            beam_width *= 2

    def links(
        self, queries: np.ndarray, beam_width: int, weights: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield query indices, matching ball centres and the total weight of matching members."""
        order = np.argsort(self.balls, kind="stable")
        sizes = np.bincount(self.balls)
        ball_weights = np.bincount(self.balls, weights)
        offsets = lengths_to_offsets(sizes)
        max_angle = np.arccos(self.threshold)
        query_norms = np.linalg.norm(queries, axis=1)

        def compute_cosines(rows, members):
            dots = rowwise_dot(queries, rows, self.vectors, members)
            return dots / (query_norms[rows] * self._lengths[members])

        for rows, balls in self._candidates(queries, beam_width):
            angles = _cosines_to_angles(compute_cosines(rows, self.centres[balls]))
            matched_weights = np.where(
                angles + self._radii[balls] <= max_angle, ball_weights[balls], 0
            )
            boundary_pairs = np.flatnonzero(
                np.abs(angles - max_angle) < self._radii[balls]
            )
            for chunk in slice_by_weight(sizes[balls[boundary_pairs]], PAIRS_PER_BATCH):
                pairs = boundary_pairs[chunk]
                pair_indices = lengths_to_parent_indices(sizes[balls[pairs]])
                members = order[
                    concat_ranges(offsets[balls[pairs]], sizes[balls[pairs]])
                ]
                meets_threshold = (
                    compute_cosines(rows[pairs][pair_indices], members)
                    >= self.threshold
                )
                matched_weights[pairs] = np.bincount(
                    pair_indices, weights[members] * meets_threshold
                )
            has_match = matched_weights > 0
            yield rows[has_match], self.centres[balls[has_match]], matched_weights[
                has_match
            ].astype(np.int64)

    def _candidates(
        self, queries: np.ndarray, beam_width: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate (query, ball) pairs that may be within the threshold.

        If candidates fill more than half of a query's beam, there may be more, so the query is
        retried with twice the beam width. The number of matches per query is therefore unbounded.
        """
        unit_queries = _normalise_vectors(queries).astype(np.float32)
        pending = np.arange(len(queries))
        max_angles = np.minimum(np.arccos(self.threshold) + self._radii, np.pi)
        min_cosines = np.cos(max_angles) - COSINE_MARGIN
        while len(pending):
            retries = []
            for chunk in slice_by_weight(
                np.full(len(pending), beam_width), PAIRS_PER_BATCH
            ):
                query_indices = pending[chunk]
                balls, scores = self._graph.search(
                    unit_queries[query_indices], beam_width
                )
                is_candidate = scores >= min_cosines[balls]
                needs_retry = (2 * is_candidate.sum(axis=1) > beam_width) & (
                    beam_width < len(self.centres)
                )
                retries.append(query_indices[needs_retry])
                is_candidate[needs_retry] = False
                yield query_indices[np.nonzero(is_candidate)[0]], balls[is_candidate]
            pending = np.concatenate(retries)
            beam_width = 2 * beam_width
            # An exhaustive search is cheaper than a traversal that would visit most nodes anyway.
            if beam_width * 2 * MAX_NEIGHBOURS >= len(self.centres):
                beam_width = len(self.centres)

    def _probes(self, rng: np.random.Generator) -> np.ndarray:
        targets = _normalise_vectors(
            self.vectors[rng.integers(len(self.vectors), size=AUDIT_QUERIES)]
        )
        if targets.shape[1] == 1:
            return targets
        orthogonal = rng.standard_normal(targets.shape)
        orthogonal = _normalise_vectors(
            orthogonal - targets * np.sum(orthogonal * targets, axis=1, keepdims=True)
        )
        angle = 0.99 * np.arccos(self.threshold)
        return np.cos(angle) * targets + np.sin(angle) * orthogonal

    def _true_pairs(self, queries: np.ndarray) -> np.ndarray:
        """Compute by brute force whether each query matches any member of each ball."""
        ground_truth = np.zeros((len(queries), len(self.centres)), bool)
        for chunk in slice_by_weight(
            np.full(len(queries), len(self.vectors)), PAIRS_PER_BATCH
        ):
            dots = _normalise_vectors(queries[chunk]) @ self.vectors.T
            rows, members = np.nonzero(dots >= self.threshold * self._lengths)
            ground_truth[rows + chunk.start, self.balls[members]] = True
        return ground_truth

    def _recall(
        self, queries: np.ndarray, ground_truth: np.ndarray, beam_width: int
    ) -> float:
        if not ground_truth.any():
            return 1.0
        return (
            sum(
                ground_truth[pairs].sum()
                for pairs in self._candidates(queries, beam_width)
            )
            / ground_truth.sum()
        )

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.linalg.norm(self.vectors, axis=1)

    @cached_property
    def _graph(self) -> Graph:
        points = _normalise_vectors(self.vectors[self.centres]).astype(np.float32)
        return Graph(points, self.layers, len(points))

    @cached_property
    def _radii(self) -> np.ndarray:
        """Angular radius of each ball: a strict upper bound on the angle from centre to member."""
        unit_vectors = _normalise_vectors(self.vectors)
        radii = np.zeros(len(self.centres))
        cosines = rowwise_dot(
            unit_vectors,
            np.arange(len(unit_vectors)),
            unit_vectors,
            self.centres[self.balls],
        )
        np.maximum.at(radii, self.balls, _cosines_to_angles(cosines))
        return radii + ANGLE_MARGIN


def _assign_leaders(unit_vectors: np.ndarray, min_cosine: float) -> np.ndarray:
    """Assign each vector to the first earlier leader that meets ``min_cosine``, or to itself."""
    is_similar = np.tril(unit_vectors @ unit_vectors.T >= min_cosine, -1)
    leaders = np.arange(len(unit_vectors))
    for row in np.flatnonzero(is_similar.any(axis=1)):
        if is_similar[row].any():
            leaders[row], is_similar[:, row] = is_similar[row].argmax(), False
    return leaders


def _normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))
