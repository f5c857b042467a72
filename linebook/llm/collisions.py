"""LSH collision counting on sorted one-dimensional projections, calibrated to a target recall.

For two unit vectors at distance `d`, the difference between their random projections is normally distributed with
standard deviation `d`. A vector *collides* with a query if its projection falls in a window centered on the query's.
Similar vectors collide on most projections and dissimilar ones on few (Huang et al., "Query-aware locality-sensitive
hashing", 2015).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

PROJECTIONS = 32

# Window half-width, as a multiple of the Euclidean distance at the similarity threshold.
_WINDOW_DISTANCES = 1.6

_MAX_CELL_BITS = 40


@dataclass(frozen=True)
class SearchPlan:
    """LSH parameters for finding pairs with a cosine similarity of at least `threshold`.

    A window contains a fixed fraction of all vectors, so counting over the full table would be quadratic. Vectors are
    therefore bucketed by the signs of `cell_bits` additional projections in each of `layouts` independent hash tables,
    and collisions are counted per bucket. Pairs with at least `min_collisions` within `half_width` are then verified.
    """

    threshold: float
    half_width: float
    min_collisions: int
    cell_bits: int
    layouts: int

    @classmethod
    def calibrated(
        cls,
        num_vectors: int,
        threshold: float,
        recall: float,
        bucket_size: int,
        cosines: Sequence[float] = (),
    ) -> "SearchPlan":
        """Return the cheapest plan that achieves `recall` for pairs at the threshold, and more for closer pairs.

        `cosines` is a sample of similarities between random pairs. Highly correlated vectors need more bits to be split
        into buckets of `bucket_size` than uncorrelated ones. Without a sample, vectors are assumed to be uncorrelated.
        """
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError(
                "the threshold and the recall must lie strictly between 0 and 1"
            )
        p_collision = math.erf(_WINDOW_DISTANCES / math.sqrt(2))
        counts = range(PROJECTIONS)
        pmf = [
            math.comb(PROJECTIONS, k)
            * p_collision**k
            * (1 - p_collision) ** (PROJECTIONS - k)
            for k in counts
        ]
        # Allocate 10% of the false-negative budget to collision counting and the rest to bucketing.
        min_collisions = int(
            np.searchsorted(np.cumsum(pmf), 0.1 * (1 - recall), "right")
        )

        def count_tables(bits: int) -> int:
            p_same_bucket = _sign_collision_probability(threshold) ** bits
            return (
                math.ceil(math.log(0.9 * (1 - recall)) / math.log1p(-p_same_bucket))
                if bits
                else 1
            )

        hist, bin_edges = np.histogram(
            np.append(cosines, 0), bins=200, range=(-1, threshold)
        )
        p_same_sign = _sign_collision_probability((bin_edges[:-1] + bin_edges[1:]) / 2)

        def estimate_cost(bits: int) -> float:
            return count_tables(bits) * max(
                bucket_size, num_vectors * np.average(p_same_sign**bits, weights=hist)
            )

        bucket_bits = min(range(_MAX_CELL_BITS + 1), key=estimate_cost)
        half_width = _WINDOW_DISTANCES * math.sqrt(2 - 2 * threshold)
        return cls(
            threshold,
            half_width,
            min_collisions,
            bucket_bits,
            count_tables(bucket_bits),
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket id of each unit vector in each hash table."""
        signs = (
            vectors
            @ _random_projection_matrix(
                vectors.shape[1], self.layouts * self.cell_bits, seed=1
            )
            > 0
        )
        return signs.reshape(len(vectors), self.layouts, self.cell_bits) @ (
            1 << np.arange(self.cell_bits)
        )

    def collision_counts(self, queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Count the collisions between each query and each unit vector. Requires fewer than 65,536 vectors."""
        directions = _random_projection_matrix(vectors.shape[1], PROJECTIONS, seed=2)
        counts = np.zeros((len(queries), len(vectors)), np.uint8)
        ranks = np.zeros(len(vectors), np.uint16)
        for centers, projections in zip(
            (queries @ directions).T, (vectors @ directions).T
        ):
            order = np.argsort(projections)
            ranks[order] = np.arange(len(vectors))
            start, end = np.searchsorted(
                projections[order],
                [centers - self.half_width, centers + self.half_width],
            )
            # Ranks before the window wrap around to large uint16 values, so one comparison checks both bounds.
            rank_offsets = ranks - start.astype(np.uint16)[:, None]
            counts += (rank_offsets < (end - start).astype(np.uint16)[:, None]).view(
                np.uint8
            )
        return counts

    def are_linked(
        self, queries: np.ndarray, vectors: np.ndarray, candidate_mask: np.ndarray
    ) -> np.ndarray:
        """Flag the candidate (query, unit vector) pairs that reach `min_collisions` and pass the exact cosine check."""
        is_match = candidate_mask & (
            self.collision_counts(queries, vectors) >= self.min_collisions
        )
        rows = np.flatnonzero(is_match.any(axis=1))
        columns = np.flatnonzero(is_match.any(axis=0))
        is_match[np.ix_(rows, columns)] &= (
            queries[rows] @ vectors[columns].T >= self.threshold
        )
        return is_match


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale finite, non-zero rows to unit length in float64, even if their squares would overflow or underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _sign_collision_probability(cosine: float | np.ndarray) -> float | np.ndarray:
    """Return the probability that a random projection gives two vectors the same sign."""
    return 1 - np.arccos(cosine) / np.pi


def _random_projection_matrix(
    dimensions: int, num_projections: int, seed: int
) -> np.ndarray:
    return np.random.default_rng([seed, dimensions]).standard_normal(
        (dimensions, num_projections)
    )
