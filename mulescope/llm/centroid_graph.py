"""Balanced k-means centroids and a neighbour graph for approximate nearest-centroid search."""

from dataclasses import dataclass
from typing import Self

import numpy as np

_SPLIT_ITERATIONS = 6
_REFINEMENT_ITERATIONS = 4
_MAX_MATRIX_CELLS = 2**21
_PAIR_BATCH_SIZE = 2**14


def fit_balanced_centroids(
    points: np.ndarray, num_clusters: int, seed: int
) -> np.ndarray:
    """Fit the centroids of ``num_clusters`` equal-sized clusters using bisecting k-means.

    The centroids are then refined, with a distance penalty on oversized clusters.
    """
    centroids = np.array(
        _split_evenly(points, num_clusters, np.random.default_rng(seed))
    )
    penalties = np.zeros(len(centroids))
    for _ in range(_REFINEMENT_ITERATIONS if len(centroids) > 1 else 0):
        nearest, distances = find_nearest_centroids(points, centroids, 2, penalties)
        sizes = np.bincount(nearest[:, 0], minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest[:, 0], points)
        centroids = (sums + centroids) / (sizes[:, None] + 1)
        median_margin = np.median(distances[:, 1] - distances[:, 0])
        penalties += median_margin * np.log((sizes + 1) / (sizes.mean() + 1))
    return centroids


def find_nearest_centroids(
    points: np.ndarray,
    centroids: np.ndarray,
    k: int,
    penalties: np.ndarray | float = 0.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's ``k`` nearest centroids, nearest first, and their squared distances."""
    k = min(k, len(centroids))
    offsets = (centroids**2).sum(axis=1) + penalties
    results = []
    for batch in np.array_split(
        points, len(points) * len(centroids) // _MAX_MATRIX_CELLS + 1
    ):
        distances = (batch**2).sum(axis=1)[:, None] + offsets - 2 * batch @ centroids.T
        nearest = np.argpartition(distances, k - 1)[:, :k]
        order = np.argsort(np.take_along_axis(distances, nearest, 1))
        nearest = np.take_along_axis(nearest, order, 1)
        results.append((nearest, np.take_along_axis(distances, nearest, 1)))
    return tuple(map(np.concatenate, zip(*results, strict=True)))


@dataclass(frozen=True, eq=False)
class CentroidGraph:
    """Centroids and their cluster sizes, connected by nearest-neighbour and long-range edges."""

    centroids: np.ndarray
    members: np.ndarray
    neighbours: np.ndarray
    beam: int

    @classmethod
    def build(
        cls,
        centroids: np.ndarray,
        cluster_sizes: np.ndarray,
        degree: int = 24,
        beam_width: int = 16,
    ) -> Self:
        """Build the graph, with long-range edges at power-of-two offsets in cluster leaf order."""
        count = len(centroids)
        skip_links = (
            np.arange(count)[:, None] + 2 ** np.arange(count.bit_length())
        ) % count
        nearest, _ = find_nearest_centroids(centroids, centroids, degree + 1)
        return cls(
            centroids, cluster_sizes, np.hstack([nearest, skip_links]), beam_width
        )

    def within_ratio(
        self, points: np.ndarray, ratio: float, min_members: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each point with the centroids within ``ratio`` times the nearest distance found.

        The radius grows until its clusters hold at least ``min_members`` in total. The search
        expands every centroid that is within the radius or among the ``beam`` nearest.
        """
        batch_size = max(_MAX_MATRIX_CELLS // self.neighbours.size, 1)
        pairs = [np.zeros((2, 0), np.int64)]
        for start in range(0, len(points), batch_size):
            in_radius = self._walk(
                points[start : start + batch_size], ratio, min_members
            )
            rows, centroids = np.nonzero(in_radius)
            pairs.append(np.stack([start + rows, centroids]))
        return tuple(np.hstack(pairs))

    def _walk(self, points: np.ndarray, ratio: float, min_members: int) -> np.ndarray:
        shape = (len(points), len(self.centroids))
        beam_width = min(self.beam, len(self.centroids))
        distances, expanded, reached = np.full(shape, np.inf), *np.zeros(
            (2, *shape), bool
        )
        reached[:, :: shape[1] // beam_width] = True
        while True:
            unscored = np.argwhere(reached & np.isinf(distances))
            for rows, nodes in (
                p.T
                for p in np.array_split(unscored, len(unscored) // _PAIR_BATCH_SIZE + 1)
            ):
                diffs = points[rows] - self.centroids[nodes]
                distances[rows, nodes] = np.linalg.norm(diffs, axis=1)
            order = np.argsort(distances)
            sorted_distances = np.take_along_axis(distances, order, 1)
            sizes = self.members[order]
            is_needed = sizes.cumsum(axis=1) - sizes < min_members
            radius = np.where(is_needed, sorted_distances, 0).max(axis=1, keepdims=True)
            radius = np.maximum(
                radius, ratio * np.maximum(sorted_distances[:, :1], 1e-6)
            )
            expansion_radius = np.maximum(radius, sorted_distances[:, [beam_width - 1]])
            rows, nodes = np.nonzero(
                reached & ~expanded & (distances <= expansion_radius)
            )
            if not len(rows):
                return distances <= radius
            expanded[rows, nodes] = True
            reached[rows[:, None], self.neighbours[nodes]] = True


def _split_evenly(
    points: np.ndarray, count: int, rng: np.random.Generator
) -> list[np.ndarray]:
    if min(count, len(points)) <= 1:
        return [points.mean(axis=0)]
    split_idx = max(len(points) * (count // 2) // count, 1)
    direction = rng.normal(size=points.shape[1])
    for _ in range(_SPLIT_ITERATIONS):
        low, high = np.split(
            points[np.argpartition(points @ direction, split_idx)], [split_idx]
        )
        direction = high.mean(axis=0) - low.mean(axis=0)
    return _split_evenly(low, count // 2, rng) + _split_evenly(
        high, count - count // 2, rng
    )
