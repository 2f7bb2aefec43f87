"""Reassign points to their nearest centroid (codebook entry), mostly without a full search.

Implements the adaptive distance bounds of Drake and Hamerly (2012). Each point tracks its ``b``
closest centroids, an upper bound on the distance to the nearest, ascending lower bounds on the
distances to the others, and one outer bound for all untracked centroids. When centroids move, the
bounds are loosened by the distance moved, following the triangle inequality. Only centroids whose
lower bound no longer exceeds the upper bound are then compared.

Points, centroids and bounds are all integers, and bounds are rounded outwards. All comparisons use
exact squared distances, so the result matches a full search, including ties.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# For points within this norm, squared distances fit in 63 bits and distances in 32 bits.
MAX_NORM = 1.5e9
_MAX_DISTANCE = 2**32 - 1
# Well above the relative error of a double-precision square root.
_ROUNDING_TOLERANCE = 1e-12
# A lower bound is worth maintaining if it resolves at least this fraction of the points.
_MIN_USEFUL_FRACTION = 0.01


@dataclass
class DistanceBounds:
    """Closest centroids and distance bounds, with one row per point in each array.

    Attributes:
        closest: Indices of ``b`` centroids, nearest first.
        upper: Upper bound on the distance to the nearest centroid.
        lower: ``b`` ascending lower bounds: one for each other tracked centroid, then the outer
            bound for all untracked centroids.
    """

    closest: np.ndarray
    upper: np.ndarray
    lower: np.ndarray

    @classmethod
    def search(
        cls, points: np.ndarray, centroids: np.ndarray, b: int
    ) -> DistanceBounds:
        """Compute the bounds by brute-force search. Requires at least ``b`` centroids."""
        sq_dists = (
            _squared_norms(points)[:, None]
            - 2 * points @ centroids.T
            + _squared_norms(centroids)
        )
        order = np.argsort(sq_dists, axis=1, kind="stable")[:, : b + 1]
        sq_dists = np.take_along_axis(sq_dists, order, axis=1)
        lower = np.full((len(points), b), _MAX_DISTANCE)
        lower[:, : sq_dists.shape[1] - 1] = _sqrt_lower_bound(sq_dists[:, 1:])
        return cls(order[:, :b], _sqrt_upper_bound(sq_dists[:, 0]), lower)

    def resized(self, b: int) -> DistanceBounds:
        """Return bounds that track ``b`` centroids per point.

        The lower bounds are ascending, so any of them can serve as the outer bound. New slots
        repeat the outer bound until the point's next full search assigns them centroids.
        """
        slots = np.minimum(np.arange(b), self.lower.shape[1] - 1)
        return DistanceBounds(self.closest[:, slots], self.upper, self.lower[:, slots])

    def follow(
        self, points: np.ndarray, old_centroids: np.ndarray, centroids: np.ndarray
    ) -> np.ndarray:
        """Update assignments and bounds after a move from ``old_centroids`` to ``centroids``.

        Returns:
            The number of failed bounds per point: 0 if no other centroid had to be compared, ``b``
            if a full search was needed.
        """
        b = self.lower.shape[1]
        shifts = _sqrt_upper_bound(_squared_norms(centroids - old_centroids))
        self.upper = np.minimum(self.upper + shifts[self.closest[:, 0]], _MAX_DISTANCE)
        self.lower[:, :-1] -= shifts[self.closest[:, 1:]]
        self.lower[:, -1] -= shifts.max()
        self._restore_order()

        loose = np.flatnonzero(self.lower[:, 0] <= self.upper)
        self.upper[loose] = _sqrt_upper_bound(
            _squared_norms(points[loose] - centroids[self.closest[loose, 0]])
        )
        n_failed = np.count_nonzero(self.lower <= self.upper[:, None], axis=1)
        for n_alternatives in range(1, b):
            self._verify(
                np.flatnonzero(n_failed == n_alternatives),
                n_alternatives,
                points,
                centroids,
            )
        to_search = np.flatnonzero(n_failed == b)
        new_bounds = DistanceBounds.search(points[to_search], centroids, b)
        self.closest[to_search], self.upper[to_search] = (
            new_bounds.closest,
            new_bounds.upper,
        )
        self.lower[to_search] = new_bounds.lower
        self._restore_order()
        return n_failed

    def errors(self, points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """Return the exact squared distance from each point to its nearest centroid."""
        return _squared_norms(points - centroids[self.closest[:, 0]])

    def _verify(
        self,
        indices: np.ndarray,
        n_alternatives: int,
        points: np.ndarray,
        centroids: np.ndarray,
    ) -> None:
        """Re-rank the first ``n_alternatives + 1`` centroids of these points by exact distance."""
        candidates = np.sort(self.closest[indices, : n_alternatives + 1], axis=1)
        sq_dists = _squared_norms(points[indices, None] - centroids[candidates])
        order = np.argsort(sq_dists, axis=1, kind="stable")
        sq_dists = np.take_along_axis(sq_dists, order, axis=1)
        self.closest[indices, : n_alternatives + 1] = np.take_along_axis(
            candidates, order, axis=1
        )
        self.upper[indices] = _sqrt_upper_bound(sq_dists[:, 0])
        self.lower[indices, :n_alternatives] = _sqrt_lower_bound(sq_dists[:, 1:])

    def _restore_order(self) -> None:
        self.lower = np.minimum.accumulate(self.lower[:, ::-1], axis=1)[:, ::-1].clip(0)


def initial_bound_count(n_centroids: int) -> int:
    """Return the initial number of bounds per point: a quarter of the centroid count."""
    return min(n_centroids, max(2, n_centroids // 4))


def adapt_bound_count(failure_histogram: np.ndarray, n_centroids: int) -> int:
    """Return the number of useful bounds plus one, clamped to 1/8 to 1/2 of the centroid count.

    Args:
        failure_histogram: Number of points with 0, 1, ... ``b`` failed bounds in the last
            iteration.
    """
    useful = np.flatnonzero(
        failure_histogram[:-1] >= _MIN_USEFUL_FRACTION * failure_histogram.sum()
    )
    target_count = min(int(useful.max(initial=0)) + 2, n_centroids // 2)
    return min(n_centroids, max(2, n_centroids // 8, target_count))


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)


def _sqrt_upper_bound(sq_dists: np.ndarray) -> np.ndarray:
    return np.ceil(np.sqrt(sq_dists) * (1 + _ROUNDING_TOLERANCE)).astype(np.int64)


def _sqrt_lower_bound(sq_dists: np.ndarray) -> np.ndarray:
    return np.floor(np.sqrt(sq_dists) * (1 - _ROUNDING_TOLERANCE)).astype(np.int64)
