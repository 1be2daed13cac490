"""An inverted index of product-quantised vectors.

Follows Jégou et al., "Product Quantization for Nearest Neighbor Search" (2011). The coarse quantiser
is itself a product quantiser with two subspaces (Babenko and Lempitsky, "The Inverted Multi-Index",
2012), so k centroids per subspace give k * k inverted lists, keeping lists short as the data grows.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

_KMEANS_ITERATIONS = 6
_CODEBOOK_SIZE = 256
# Tolerance for rounding error in the float32 distance tables.
_SLACK = 1e-2


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    distances = points @ (-2 * centroids.T)
    distances += (centroids**2).sum(axis=1)
    distances += (points**2).sum(axis=1)[:, None]
    return distances


def _kmeans(points: np.ndarray, num_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm seeded with the first points. ``points`` should be in random order."""
    centroids = points[:num_centroids].copy()
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _squared_distances(points, centroids).argmin(axis=1)
        counts = np.bincount(assignments, minlength=len(centroids))[:, None]
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        np.divide(sums, counts, out=centroids, where=counts > 0, casting="unsafe")
    return centroids


@dataclass(frozen=True)
class ProductQuantizer:
    """A product quantiser with one codebook per subspace of contiguous dimensions."""

    codebooks: list[np.ndarray]

    @classmethod
    def fit(cls, points: np.ndarray, num_subspaces: int, num_centroids: int) -> Self:
        """Learn up to ``num_centroids`` centroids in each subspace."""
        return cls(
            [
                _kmeans(part, num_centroids)
                for part in np.array_split(points, num_subspaces, axis=1)
            ]
        )

    def tables(self, points: np.ndarray):
        """Return a table of squared point-to-centroid distances for each subspace."""
        subvectors = np.array_split(points, len(self.codebooks), axis=1)
        return map(_squared_distances, subvectors, self.codebooks)

    def encode(self, points: np.ndarray) -> np.ndarray:
        """Encode each point as the index of its nearest centroid in each subspace."""
        return np.stack([table.argmin(axis=1) for table in self.tables(points)], axis=1)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Reconstruct approximate points from their codes."""
        return np.hstack(
            [codebook[code] for codebook, code in zip(self.codebooks, codes.T)]
        )

    def distances(self, points: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Compute asymmetric squared distances from every point to every code by table lookup."""
        return sum(
            table.take(code, axis=1)
            for table, code in zip(self.tables(points), codes.T)
        )


@dataclass(frozen=True)
class CoarseQuantizer:
    """A coarse quantiser where list ``i * k + j`` maps to centroids i and j of the two subspaces."""

    halves: ProductQuantizer

    def __len__(self) -> int:
        return math.prod(map(len, self.halves.codebooks))

    def centres(self, list_ids: np.ndarray) -> np.ndarray:
        """Return the centroid of each given inverted list."""
        return self.halves.decode(
            np.stack(np.divmod(list_ids, len(self.halves.codebooks[1])), axis=1)
        )

    def nearest(self, points: np.ndarray, count: int) -> np.ndarray:
        """Return the ids of each point's ``count`` nearest inverted lists, nearest first."""
        tables = list(self.halves.tables(points))
        first, second = (
            np.argsort(table, axis=1, kind="stable")[:, :count] for table in tables
        )
        # The list pairing the a-th and b-th nearest centroids is no closer than a * b - 1 other
        # lists, so only pairs with a * b <= count need to be considered.
        ranks = np.arange(1, first.shape[1] + 1)
        a, b = np.nonzero(np.outer(ranks, ranks) <= count)
        first = first[:, a]
        second = second[:, b]
        rows = np.arange(len(points))[:, None]
        order = np.argsort(
            tables[0][rows, first] + tables[1][rows, second], axis=1, kind="stable"
        )
        return (first * tables[1].shape[1] + second)[rows, order[:, :count]].astype(
            np.int32
        )

    def sufficient_probes(
        self, points: np.ndarray, min_cosine: float, recall: float
    ) -> int:
        """Estimate the fewest probes that achieve ``recall`` for neighbours at exactly ``min_cosine``.

        Each unit vector gets a synthetic neighbour, made by rotating it towards another input point.
        """
        orthogonal = np.roll(points, 1, axis=0)
        orthogonal -= points * (orthogonal * points).sum(axis=1, keepdims=True)
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-6
        )
        target_lists = self.nearest(
            min_cosine * points + math.sqrt(1 - min_cosine**2) * orthogonal, 1
        )
        num_probes = 1
        while num_probes < len(self):
            if (self.nearest(points, num_probes) == target_lists).any(
                axis=1
            ).mean() >= recall:
                break
            num_probes += 1 + num_probes // 8
        return min(num_probes, len(self))


@dataclass(frozen=True)
class VectorIndex:
    """An IVF-PQ index: coarse quantiser, residual quantiser, probe count and search radius."""

    lists: CoarseQuantizer
    residuals: ProductQuantizer
    probes: int
    radius: float

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        num_lists: float,
        num_subspaces: int,
        min_cosine: float,
        recall: float,
    ) -> Self:
        """Fit about ``num_lists`` inverted lists to a non-empty, shuffled sample of unit vectors."""
        coarse = CoarseQuantizer(
            ProductQuantizer.fit(sample, 2, math.ceil(math.sqrt(num_lists)))
        )
        residuals = sample - coarse.centres(coarse.nearest(sample, 1)[:, 0])
        return cls(
            coarse,
            ProductQuantizer.fit(
                residuals, min(num_subspaces, sample.shape[1]), _CODEBOOK_SIZE
            ),
            coarse.sufficient_probes(sample, min_cosine, recall),
            math.sqrt(2 - 2 * min_cosine),
        )

    def encode(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's lists to probe (its own first), PQ codes and quantisation error."""
        probes = self.lists.nearest(points, self.probes)
        residuals = points - self.lists.centres(probes[:, 0])
        codes = self.residuals.encode(residuals)
        return (
            probes,
            codes,
            np.linalg.norm(residuals - self.residuals.decode(codes), axis=1),
        )

    def may_be_near(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray, errors: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the list members that may be within the search radius of each query.

        The radius is widened by each member's quantisation error, so the triangle inequality
        guarantees no false negatives.
        """
        residuals = queries - self.lists.centres(np.array([list_id]))
        return (
            self.residuals.distances(residuals, codes)
            <= (self.radius + errors + _SLACK) ** 2
        )
