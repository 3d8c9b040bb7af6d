"""Distances between a batch of vectors and a set of cluster centres."""

from __future__ import annotations

import numpy as np

from shelfspark.kernels.arrays import positions_in_runs, row_sums

DISTANCES_PER_STEP = 250_000


def find_nearest_centres(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centre; ties go to the lowest index."""
    step = max(1, DISTANCES_PER_STEP // len(centres))
    parts = [
        _find_nearest_in_batch(vectors[i : i + step], centres)
        for i in range(0, len(vectors), step)
    ]
    return np.concatenate(parts)


def _find_nearest_in_batch(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Find nearest centres by matrix product, rechecking ties within rounding error exactly."""
    centre_sq_norms = np.einsum("ij,ij->i", centres, centres)
    approx_scores = centre_sq_norms - 2 * (vectors @ centres.T)
    scale = np.einsum("ij,ij->i", vectors, vectors) + centre_sq_norms.max()
    tolerance = 8 * (vectors.shape[1] + 2) * np.finfo(np.float64).eps * scale
    is_candidate = approx_scores <= (approx_scores.min(axis=1) + tolerance)[:, None]
    nearest = is_candidate.argmax(axis=1)

    ambiguous = np.flatnonzero(is_candidate.sum(axis=1) > 1)
    rows, cols = np.nonzero(is_candidate[ambiguous])
    order = np.lexsort(
        (cols, squared_distances(vectors[ambiguous[rows]], centres[cols]), rows)
    )
    nearest[ambiguous] = cols[order[positions_in_runs(rows[order]) == 0]]
    return nearest


def squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances row by row, or from every row to one point."""
    return row_sums(np.square(vectors - others))


def sum_by_cluster(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the sum of each cluster's vectors, with their count in the last column."""
    nearest = find_nearest_centres(vectors, centres)
    order = np.argsort(nearest, kind="stable")
    cluster_ids, starts, sizes = np.unique(
        nearest[order], return_index=True, return_counts=True
    )
    sums = np.zeros((len(centres), centres.shape[1] + 1))
    sums[cluster_ids, :-1] = np.add.reduceat(vectors[order], starts)
    sums[cluster_ids, -1] = sizes
    return sums


def draw_exponentials(hashes: np.ndarray, round_no: int) -> np.ndarray:
    """Map 64-bit hashes to exponential samples that differ per round, using SplitMix64."""
    mixed = hashes + np.uint64(round_no * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return -np.log(((mixed >> 12) + 0.5) / 2**52)


def sample_kmeans_plus_plus(
    sample: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Sample up to k distinct rows by weighted k-means++ (Arthur and Vassilvitskii, 2007)."""
    rng = np.random.default_rng(seed)
    selected, min_sq_dists = [], np.ones(len(sample))
    while len(selected) < k and (sampling_weights := min_sq_dists * weights).any():
        selected.append(
            rng.choice(len(sample), p=sampling_weights / sampling_weights.sum())
        )
        diffs = sample - sample[selected[-1]]
        sq_dists = np.einsum("ij,ij->i", diffs, diffs)
        min_sq_dists = (
            sq_dists if len(selected) == 1 else np.minimum(min_sq_dists, sq_dists)
        )
    return sample[selected]


def compute_silhouettes(
    vectors: np.ndarray,
    labels: np.ndarray,
    sizes: np.ndarray,
    means: np.ndarray,
    variances: np.ndarray,
) -> np.ndarray:
    """Return each vector's silhouette score under squared distance; `labels` are cluster indices.

    The mean squared distance to a cluster's members is the squared distance to their mean plus
    the within-cluster variance, so no pairwise distances are needed.
    """
    mean_dists = (
        np.column_stack([squared_distances(vectors, mean) for mean in means])
        + variances
    )
    rows = np.arange(len(vectors))
    intra_dists = (
        mean_dists[rows, labels] * sizes[labels] / np.maximum(sizes[labels] - 1, 1)
    )
    mean_dists[rows, labels] = np.inf
    inter_dists = mean_dists.min(axis=1)
    denom = np.maximum(intra_dists, inter_dists)
    is_defined = (sizes[labels] > 1) & np.isfinite(inter_dists) & (denom > 0)
    return np.divide(
        inter_dists - intra_dists, denom, out=np.zeros(len(vectors)), where=is_defined
    )
