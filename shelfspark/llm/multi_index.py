"""Inverted multi-index (Babenko and Lempitsky, 2012) for inner product similarity search.

Each half of a vector is quantised with a separate codebook, so k centroids per half give k * k
cells. The distance from a query to a cell (the negative inner product) is the sum of its distances
to the two centroids, so a heap can yield cells nearest first without scoring them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

LLOYD_ITERATIONS = 12
ASSIGNMENT_BATCH_SIZE = 4096


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks for the two vector halves. Cell `i * k + j` pairs `front[i]` with `back[j]`."""

    front: np.ndarray
    back: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int) -> MultiIndex:
        """Fit a k-means codebook to each half of the sample vectors.

        `sample` must be in random order because its first rows are the initial centroids.
        """
        halves = np.split(sample, [sample.shape[1] // 2], axis=1)
        return cls(*(_fit_kmeans(half, n_centroids) for half in halves))

    @property
    def n_cells(self) -> int:
        """The number of centroid pairs."""
        return len(self.front) * len(self.back)

    def cells_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell ID of each vector."""
        front, back = np.split(vectors, [self.front.shape[1]], axis=1)
        return _find_nearest_centroids(front, self.front) * len(
            self.back
        ) + _find_nearest_centroids(back, self.back)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cell IDs by ascending distance to `query` (the multi-sequence algorithm)."""
        split_index = self.front.shape[1]
        k = len(self.back)
        front_ids, front_distances = _sort_distances(
            -(self.front @ query[:split_index])
        )
        back_ids, back_distances = _sort_distances(-(self.back @ query[split_index:]))
        heap = [(front_distances[0] + back_distances[0], 0, 0)]
        while heap:
            _, i, j = heappop(heap)
            yield front_ids[i] * k + back_ids[j]
            if j + 1 < k:
                heappush(heap, (front_distances[i] + back_distances[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(front_ids):
                heappush(heap, (front_distances[i + 1] + back_distances[0], i + 1, 0))

    def visit(
        self, query: np.ndarray, cell_sizes: list[int], n_entries: int
    ) -> list[int]:
        """Return the nearest non-empty cells, stopping when their total size reaches `n_entries`."""
        visited = []
        for cell in self.traverse(query):
            if n_entries <= 0:
                break
            if cell_sizes[cell]:
                visited.append(cell)
                n_entries -= cell_sizes[cell]
        return visited

    def entries_before(
        self, query: np.ndarray, cell_sizes: list[int], cells: list[int]
    ) -> list[int]:
        """Return the number of entries scanned before the traversal reaches each of `cells`."""
        target_cells = set(cells)
        offsets = {}
        n_scanned = 0
        for cell in self.traverse(query):
            if len(offsets) == len(target_cells):
                break
            if cell in target_cells:
                offsets[cell] = n_scanned
            n_scanned += cell_sizes[cell]
        return [offsets[cell] for cell in cells]


def _sort_distances(distances: np.ndarray) -> tuple[list[int], list[float]]:
    order = np.argsort(distances, kind="stable")
    return order.tolist(), distances[order].tolist()


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    batches = np.array_split(points, len(points) // ASSIGNMENT_BATCH_SIZE + 1)
    return np.concatenate(
        [(batch @ centroids.T - half_sq_norms).argmax(axis=1) for batch in batches]
    )


def _fit_kmeans(points: np.ndarray, n_centroids: int) -> np.ndarray:
    centroids = points[:n_centroids].copy()
    for _ in range(LLOYD_ITERATIONS):
        assignments = _find_nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        counts = np.bincount(assignments, minlength=len(centroids))[:, None]
        centroids = np.where(counts > 0, sums / np.maximum(counts, 1), centroids)
    return centroids
