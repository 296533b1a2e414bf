"""Overlapping clustering of unit vectors, using residual quantization with two small codebooks."""

import math
from dataclasses import dataclass

import numpy as np

_ITERATIONS = 8
_BLOCK_SIZE = 256


@dataclass(frozen=True)
class Clusters:
    """Cluster centres, each represented as a coarse centre plus a fine offset.

    A million centres therefore require only two thousand stored vectors.
    """

    coarse: np.ndarray
    fine: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_clusters: int) -> "Clusters":
        """Fit about `num_clusters` clusters with k-means on the sample, then on its residuals."""
        coarse = _k_means(sample, math.ceil(math.sqrt(num_clusters)))
        residuals = sample - coarse[_find_nearest_centres(sample, coarse)]
        return cls(
            coarse, _k_means(residuals[::-1], math.ceil(num_clusters / len(coarse)))
        )

    def closest(self, points: np.ndarray, overlap: int) -> np.ndarray:
        """Return the IDs of each point's `overlap` closest clusters, in ascending ID order."""
        coarse_ids = np.argsort(_squared_distances(points, self.coarse), axis=1)[
            :, :overlap
        ]
        residuals = (points - self.coarse[column] for column in coarse_ids.T)
        distances = np.hstack(
            [_squared_distances(residual, self.fine) for residual in residuals]
        )
        coarse_ranks, fine_ids = np.divmod(
            np.argsort(distances, axis=1)[:, :overlap], len(self.fine)
        )
        return np.sort(
            np.take_along_axis(coarse_ids, coarse_ranks, axis=1) * len(self.fine)
            + fine_ids,
            axis=1,
        )


def drop_near_duplicates(sample: np.ndarray, min_cosine: float) -> np.ndarray:
    """Drop vectors whose cosine similarity to any earlier vector is at least `min_cosine`.

    A large group of near-duplicates would otherwise get several centres of its own and be split
    across cluster boundaries.
    """
    sample_f32 = sample.astype(np.float32)
    keep_masks = []
    for i in range(0, len(sample), _BLOCK_SIZE):
        is_similar = (
            sample_f32[i : i + _BLOCK_SIZE] @ sample_f32[: i + _BLOCK_SIZE].T
            >= min_cosine
        )
        keep_masks.append(~np.tril(is_similar, i - 1).any(axis=1))
    return sample[np.concatenate(keep_masks)]


def _k_means(points: np.ndarray, num_clusters: int) -> np.ndarray:
    centres = points[:num_clusters].copy()
    for _ in range(_ITERATIONS):
        nearest = _find_nearest_centres(points, centres)
        sums = np.zeros_like(centres)
        sizes = np.bincount(nearest, minlength=len(centres))
        np.add.at(sums, nearest, points)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres


def _find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    blocks = (points[i : i + _BLOCK_SIZE] for i in range(0, len(points), _BLOCK_SIZE))
    return np.concatenate(
        [_squared_distances(block, centres).argmin(axis=1) for block in blocks]
    )


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centres.T
        + (centres**2).sum(axis=1)
    )
