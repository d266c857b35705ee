"""Permutation indexing: represent each vector by its nearest pivots on the unit sphere, in order of distance.

Pivots are sampled from the data, so they follow its density. They are kept more than twice the threshold
angle apart. Otherwise noise would determine the order of the pivots from one cluster of near-duplicates,
and its members would have few pivots in common.

A pivot's core is the set of vectors within half the threshold angle of it. By the triangle inequality, all
members of a core match each other, and none matches a member of another core.
"""

import math
from dataclasses import dataclass

import numpy as np

COMPARISON_BATCH_SIZE = 256
# Safety margin so that rounding errors cannot break the triangle inequality guarantees.
CORE_MARGIN = 1e-6
NO_CORE = -1


@dataclass(frozen=True)
class Pivots:
    """Unit pivot vectors as the rows of ``points``, and the minimum cosine similarity for core membership."""

    points: np.ndarray
    core_cosine: float

    @classmethod
    def from_sample(cls, sample: np.ndarray, min_cosine: float) -> "Pivots":
        """Shift each sampled vector to its neighbors' centroid, then pick well-separated ones, largest cluster first."""
        sample, angle = normalize_rows(sample), math.acos(min_cosine)
        batches = [
            slice(start, start + COMPARISON_BATCH_SIZE)
            for start in range(0, len(sample), COMPARISON_BATCH_SIZE)
        ]
        centroids = np.zeros_like(sample)
        n_neighbors = np.zeros(len(sample))
        for batch in batches:
            is_neighbor = sample[batch] @ sample.T >= min_cosine
            centroids[batch], n_neighbors[batch] = sample[
                batch
            ] + is_neighbor @ sample, is_neighbor.sum(axis=1)
        centroids = normalize_rows(centroids)[np.argsort(-n_neighbors, kind="stable")]

        is_selected = np.zeros(len(centroids), bool)
        for batch in batches:
            for index, is_close in enumerate(
                centroids[batch] @ centroids.T >= math.cos(2 * angle), batch.start
            ):
                is_selected[index] = not (is_close & is_selected).any()
        return cls(centroids[is_selected], math.cos(angle / 2) + CORE_MARGIN)

    def describe(self, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's ``k`` nearest pivots, nearest first, and its core's pivot or ``NO_CORE``.

        If there are fewer than ``k`` pivots, all permutations are padded with the same placeholder indices.
        """
        cosines = normalize_rows(vectors) @ self.points.T
        padding = -2.0 - np.arange(max(k - len(self.points), 0))
        distances = -np.hstack([cosines, np.tile(padding, (len(vectors), 1))])
        nearest = np.argpartition(distances, k - 1, axis=1)[:, :k]
        order = np.argsort(np.take_along_axis(distances, nearest, axis=1), axis=1)
        permutations = np.take_along_axis(nearest, order, axis=1)
        return permutations, np.where(
            cosines.max(axis=1) >= self.core_cosine, permutations[:, 0], NO_CORE
        )


def cosine_similarity_matrix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = _rescale_rows(left)
    right = _rescale_rows(right)
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_rows(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact, to avoid overflow and underflow when squaring."""
    return np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True, initial=0))[1]
    )
