"""The coarse quantizer of a vector index, shared by all tasks: a rotation and cell centroids."""

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from padron.llm.dimension_scan import squared_distances

MIN_SAMPLES_PER_CENTROID = 16

_ITERATIONS = 10
_ROW_BATCH_SIZE = 1024


@dataclass(frozen=True)
class Quantizer:
    """The rotation origin (`middle`) and cell centroids (`centres`) for vectors of one length."""

    middle: np.ndarray
    centres: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_lists: float) -> "Quantizer":
        """Cluster the sample into about sqrt(`n_lists`) cells."""
        sample = np.unique(sample, axis=0)
        median = np.median(sample, axis=0)
        return cls(
            median,
            k_means(
                (sample - median) @ _random_rotation_matrix(len(median)),
                math.sqrt(n_lists),
            ),
        )

    @classmethod
    def blank(cls, length: int) -> "Quantizer":
        """Create a single-cell quantizer for a vector length too rare to be sampled."""
        return cls(np.zeros(length), np.zeros((1, length)))

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Center the vectors and apply a fixed random rotation, which preserves distances."""
        return (vectors - self.middle) @ _random_rotation_matrix(len(self.middle))


def k_means(points: np.ndarray, n_clusters: float) -> np.ndarray:
    """Fit about `n_clusters` centroids, given enough distinct points, and drop empty clusters."""
    points = np.random.default_rng(0).permutation(np.unique(points, axis=0))
    centroids = points[
        : max(min(round(n_clusters), len(points) // MIN_SAMPLES_PER_CENTROID), 1)
    ].copy()
    for _ in range(_ITERATIONS):
        labels = find_nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, points)
        sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        np.divide(sums, sizes, out=centroids, where=sizes > 0)
    return centroids[np.unique(find_nearest_centroids(points, centroids))]


def find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each point."""
    batches = np.split(points, range(_ROW_BATCH_SIZE, len(points), _ROW_BATCH_SIZE))
    return np.concatenate(
        [squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


@lru_cache(maxsize=8)
def _random_rotation_matrix(length: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(0).standard_normal((length, length))).Q
