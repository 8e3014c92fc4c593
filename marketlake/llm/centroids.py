"""Centroids and their proximity graph: the part of a nearest-neighbour index held by every task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_SPLIT_STEPS = 8
_DEGREE = 20
_ENTRY_POINTS = 8
_BEAM_WIDTH = 12
_REFERENCE_NEIGHBOURS = 8
# Below this, float32 distances between unit vectors are rounding noise, and so are their ratios.
_MIN_DISTANCE = 1e-3
# Keep the working arrays of a search small enough to fit in the CPU cache.
_DISTANCES_PER_BATCH = 1 << 17
_COMPONENTS_PER_BATCH = 1 << 16


def fit_balanced_centroids(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the centroids of `k` equal-sized clusters, using balanced bisecting k-means."""
    if k == 1:
        return points.mean(axis=0, keepdims=True)
    split_index = len(points) * (k // 2) // k
    direction = rng.normal(size=points.shape[1]).astype(points.dtype)
    for _ in range(_SPLIT_STEPS):
        low, high = np.split(
            points[np.argsort(points @ direction, kind="stable")], [split_index]
        )
        direction = high.mean(axis=0) - low.mean(axis=0)
    halves = (low, k // 2), (high, k - k // 2)
    return np.vstack([fit_balanced_centroids(*half, rng) for half in halves])


def reference_distance(sorted_distances: np.ndarray) -> np.ndarray:
    """Return each row's distance to the farthest of its `_REFERENCE_NEIGHBOURS` nearest neighbours.

    Using only the nearest is much noisier, and requires reading twice the data for the same recall.
    """
    return sorted_distances[:, :_REFERENCE_NEIGHBOURS][:, -1:]


@dataclass(frozen=True)
class CentroidGraph:
    """A proximity graph of unit-length `centroids`, with their adjacency lists in `links`."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def over(cls, means: np.ndarray) -> CentroidGraph:
        """Build a k-NN graph over the distinct normalized means, plus a ring to keep it connected.

        Reverse edges are added up to the degree limit, or none would lead from dense to sparse
        regions.
        """
        norms = np.maximum(np.linalg.norm(means, axis=1, keepdims=True), 1e-12)
        centroids = np.unique((means / norms).round(5), axis=0).astype(np.float32)
        links = [
            np.argsort(centroids @ -centroid)[:_DEGREE].tolist()
            for centroid in centroids
        ]
        for neighbours_at_rank in list(zip(*links)):
            for node, neighbour in enumerate(neighbours_at_rank):
                if node not in links[neighbour] and len(links[neighbour]) < 2 * _DEGREE:
                    links[neighbour].append(node)
        for node, neighbours in enumerate(links):
            neighbours += [(node + 1) % len(links)] * (
                2 * _DEGREE + 1 - len(neighbours)
            )
        return cls(centroids, np.array(links))

    def distances(self, points: np.ndarray, ratio: float = 1.0) -> np.ndarray:
        """Return the distances from each unit vector to the centroids visited by a beam search.

        Unvisited centroids get infinity. The search expands the nearest centroids so far, and all
        within `ratio` times the `reference_distance`, until it finds no new nodes.
        """
        distances = np.full((len(points), len(self.centroids)), np.inf, np.float32)
        batch_size = max(1, _DISTANCES_PER_BATCH // len(self.centroids))
        for start in range(0, len(points), batch_size):
            batch = slice(start, start + batch_size)
            self._walk(np.ascontiguousarray(points[batch]), ratio, distances[batch])
        return distances

    def _walk(self, points: np.ndarray, ratio: float, distances: np.ndarray) -> None:
        """Fill `distances` in place, searching all points in lockstep until each one converges."""
        active = np.arange(len(points))
        expanded = np.zeros(distances.shape, bool)
        frontier = np.zeros(distances.shape, bool)
        frontier[
            :, np.linspace(0, len(self.centroids) - 1, _ENTRY_POINTS).astype(int)
        ] = True
        while len(active):
            rows, nodes = _nonzero_indices(frontier)
            distances[active[rows], nodes] = self._between(points, active[rows], nodes)
            current = distances[active]
            unvisited = np.isinf(current)
            beam = np.sort(current, axis=1)[:, :_BEAM_WIDTH]
            candidates = ~unvisited & (
                current <= np.maximum(beam[:, -1:], ratio * reference_distance(beam))
            )
            rows, nodes = _nonzero_indices(candidates & ~expanded)
            expanded |= candidates
            frontier[rows[:, None], self.links[nodes]] = True
            frontier &= unvisited
            is_active = frontier.any(axis=1)
            active = active[is_active]
            expanded = expanded[is_active]
            frontier = frontier[is_active]

    def _between(
        self, points: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Return the distance from each of `points[rows]` to the corresponding centroid in `nodes`.

        Avoids a matrix product, whose rounding of a pair would depend on the rest of the batch.
        """
        cosines = np.empty(len(rows), points.dtype)
        batch_size = max(1, _COMPONENTS_PER_BATCH // points.shape[1])
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            operands = points.take(rows[batch], axis=0), self.centroids.take(
                nodes[batch], axis=0
            )
            cosines[batch] = np.einsum("pd,pd->p", *operands)
        return np.sqrt(np.maximum(2 - 2 * cosines, _MIN_DISTANCE**2))


def _nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the same row and column indices as `np.nonzero`, which is slow on 2D arrays."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])
