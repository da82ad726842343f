"""Locality-sensitive hashing (LSH) of unit vectors using quantised Gaussian projections.

See Datar, Immorlica, Indyk and Mirrokni, "Locality-Sensitive Hashing Scheme Based on p-Stable
Distributions" (2004).
"""

from __future__ import annotations

import math

import numpy as np

from hailhouse.llm.words import GOLDEN_RATIO_64, mix

_WIDTH_IN_RADII = 4


class PStableHasher:
    """LSH tables in which vectors with cosine similarity >= ``threshold`` are likely to collide.

    Each table's key combines several quantised projections. The number of projections is chosen
    so that a vector has about one false positive among the ``count`` others across all tables,
    assuming they are orthogonal to it. The number of tables is chosen so that a pair exactly at
    the threshold collides with probability ``recall``. Recall is much higher for closer pairs.
    """

    def __init__(self, threshold: float, recall: float, count: int, seed: int) -> None:
        radius = math.sqrt(2 - 2 * threshold)
        self.width = _WIDTH_IN_RADII * radius
        p_near, p_far = (
            collision_probability(d, self.width) for d in (radius, math.sqrt(2))
        )
        self.projections = 0
        while not self.projections or count * p_far**self.projections * self.tables > 1:
            self.projections += 1
            self.tables = math.ceil(
                math.log1p(-recall) / math.log1p(-(p_near**self.projections))
            )
        self._seed = seed
        self._planes = np.zeros((0, 0))

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket in each table. The vectors need not be normalised."""
        dimension = vectors.shape[1]
        if len(self._planes) != dimension + 1:
            rng = np.random.default_rng([self._seed, dimension])
            self._planes = rng.normal(
                size=(dimension + 1, self.projections * self.tables)
            )
            self._planes[-1] = rng.uniform(0, self.width, self._planes.shape[1])
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        bins = np.floor(
            (unit_vectors @ self._planes[:-1] + self._planes[-1]) / self.width
        )
        keys = mix(np.arange(self.tables) + self.tables * dimension)
        for projection_bins in np.hsplit(
            bins.astype(np.int64).view(np.uint64), self.projections
        ):
            keys = keys * GOLDEN_RATIO_64 + projection_bins
        return mix(keys).view(np.int64)


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that two vectors ``distance`` apart share a bin in one projection."""
    ratio = width / distance
    correction = math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))
    return math.erf(ratio / math.sqrt(2)) - correction
