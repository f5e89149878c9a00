"""Nearest-neighbour search and k-means clustering on NumPy arrays of bounded size."""

import numpy as np

_BLOCK_PAIRS = 2**22


def nearest(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of up to `k` nearest points per query, sorted by ascending distance.

    Neighbours are selected with a matrix product. Distances are then computed directly to avoid its rounding error.
    """
    k, mean = min(k, len(points)), points.mean(axis=0)
    centred = points - mean
    half_sq_norms = (centred**2).sum(axis=1) / 2
    block_rows = max(1, _BLOCK_PAIRS // max(len(points), k * points.shape[1]))
    indices = np.empty((len(queries), k), np.int64)
    distances = np.empty((len(queries), k))
    for start in range(0, len(queries), block_rows):
        block = slice(start, start + block_rows)
        top_k = np.argpartition(
            half_sq_norms - (queries[block] - mean) @ centred.T, k - 1, axis=1
        )[:, :k]
        top_k_dist = np.linalg.norm(queries[block, None] - points[top_k], axis=2)
        order = np.argsort(top_k_dist, axis=1, kind="stable")
        indices[block], distances[block] = np.take_along_axis(
            top_k, order, 1
        ), np.take_along_axis(top_k_dist, order, 1)
    return indices, distances


def fit_centroids(sample: np.ndarray, count: int, iterations: int = 8) -> np.ndarray:
    """Fit at most `count` k-means centroids, initialised from the first points of an already shuffled sample."""
    centroids = sample[:count]
    for _ in range(iterations):
        labels = nearest(sample, centroids, 1)[0][:, 0]
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, sample)
        centroids = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
