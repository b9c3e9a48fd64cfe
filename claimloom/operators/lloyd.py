"""In-memory k-means routines for weighted points."""

import sys

import numpy as np
from pyspark import cloudpickle

MAX_ITERATIONS = 300


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the (point, centre) squared distance matrix. Subtracting first preserves precision far from the origin."""
    offsets = (points - centre for centre in centres)
    return np.stack(
        [np.einsum("ij,ij->i", offset, offset) for offset in offsets], axis=1
    )


def init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial centres with greedy k-means++ (Arthur and Vassilvitskii, 2007). Requires k distinct points."""
    centre_indices = [rng.choice(len(points), p=weights / weights.sum())]
    min_distances = squared_distances(points, points[centre_indices])[:, 0]
    while len(centre_indices) < k:
        sampling_weights = weights * min_distances
        candidates = rng.choice(
            len(points),
            size=2 + int(np.log(k)),
            p=sampling_weights / sampling_weights.sum(),
        )
        candidate_distances = np.minimum(
            squared_distances(points, points[candidates]), min_distances[:, None]
        )
        best = (weights @ candidate_distances).argmin()
        centre_indices.append(candidates[best])
        min_distances = candidate_distances[:, best]
    return points[centre_indices]


def run_lloyd(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Iterate until labels converge and return (centres, labels, squared distances). No cluster is left empty."""
    k = len(centres)
    point_indices = np.arange(len(points))
    distances = squared_distances(points, centres)
    labels = None
    for _ in range(MAX_ITERATIONS):
        new_labels = distances.argmin(axis=1)
        for empty_cluster in np.flatnonzero(np.bincount(new_labels, minlength=k) == 0):
            can_reassign = np.bincount(new_labels, minlength=k)[new_labels] > 1
            new_labels[
                np.where(
                    can_reassign, distances[point_indices, new_labels], -1
                ).argmax()
            ] = empty_cluster
        if np.array_equal(new_labels, labels):
            break
        labels = new_labels
        cluster_weights = np.eye(k)[labels] * weights[:, None]
        centres = cluster_weights.T @ points / cluster_weights.sum(axis=0)[:, None]
        distances = squared_distances(points, centres)
    return centres, labels, distances[point_indices, labels]


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
