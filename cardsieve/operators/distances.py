"""Euclidean distances between two point sets of bounded size, computed within a single task."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Squared distances that agree to this many decimals are tied.
TIE_DECIMALS = 10
# Upper bound on the relative error of a squared distance computed by matrix multiplication.
ROUNDING_TOLERANCE = 1e-13

_MATRIX_CELLS = 1 << 20
# 1 MB of float32 values, small enough to stay in the CPU cache.
_SCREEN_CELLS = 1 << 18
# Coordinates are clipped to this magnitude so that their sums of squares cannot overflow float32.
_SCREEN_LIMIT = 1e15


class Points(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch) -> "Points":
        return cls(rows["id"].to_numpy(), vectors_to_matrix(rows["vector"]))

    def take(self, indices: np.ndarray | slice) -> "Points":
        return Points(self.ids[indices], self.vectors[indices])


class Matches(NamedTuple):
    """Point pairs with their squared distance and its rounded value, used to detect ties."""

    id: np.ndarray
    neighbour_id: np.ndarray
    squared: np.ndarray
    tie_key: np.ndarray

    SCHEMA = "id bigint, neighbour_id bigint, squared double, tie_key double"

    @classmethod
    def best_of(cls, parts: Sequence["Matches"], k: int) -> "Matches":
        """Merge partial results into the k nearest matches per point, sorted by id and distance."""
        empty = [np.zeros(0, dtype) for dtype in ("i8", "i8", "f8", "f8")]
        merged = cls(*map(np.concatenate, zip(empty, *parts)))
        order = np.lexsort((merged.neighbour_id, merged.tie_key, merged.id))
        ranks = np.arange(len(order)) - np.searchsorted(
            merged.id[order], merged.id[order]
        )
        return cls(*(column[order[ranks < k]] for column in merged))

    def to_batch(self) -> pa.RecordBatch:
        return pa.record_batch(self._asdict())


def closest(queries: Points, bounds: np.ndarray, targets: Points, k: int) -> Matches:
    """Return each query's k nearest targets with a tie key within its bound, excluding itself.

    Matrix multiplication selects candidates, allowing for rounding error. Their distances are then
    recomputed by subtraction, which is accurate for nearby points. ``bounds`` is tightened in
    place using the distances to the targets.
    """
    matches = []
    chunk_starts = np.arange(0, len(targets.ids), max(1, len(targets.ids) // (8 * k)))
    for rows, approx_squared, norms in squared_distances(
        queries.vectors, targets.vectors
    ):

        def add_tolerance(limit: np.ndarray) -> np.ndarray:
            return (
                limit
                + 2 * 10.0**-TIE_DECIMALS
                + 8 * ROUNDING_TOLERANCE * (norms + np.abs(limit))
            )

        if len(targets.ids) > k and np.isinf(bounds[rows]).any():
            # Any k + 1 points bound the k-th neighbour's distance; chunk minima give a tight bound.
            minima = np.fmin.reduceat(approx_squared, chunk_starts, axis=1)
            bounds[rows] = np.fmin(
                bounds[rows], add_tolerance(np.partition(minima, k, axis=1)[:, k])
            )
        candidates = np.flatnonzero(
            ~(approx_squared > add_tolerance(bounds[rows])[:, None])
        )
        query_idx, target_idx = np.divmod(candidates, len(targets.ids))
        query_idx += rows.start
        squared = ((queries.vectors[query_idx] - targets.vectors[target_idx]) ** 2).sum(
            axis=1
        )
        tie_key = np.where(squared < 1e15, squared.round(TIE_DECIMALS), squared)
        pairs = Matches(
            queries.ids[query_idx], targets.ids[target_idx], squared, tie_key
        )
        is_valid = (pairs.id != pairs.neighbour_id) & (tie_key <= bounds[query_idx])
        matches.append(
            Matches.best_of([Matches(*(column[is_valid] for column in pairs))], k)
        )
    return Matches.best_of(matches, k)


def filter_queries_by_bound(
    queries: np.ndarray,
    bounds: np.ndarray,
    groups: Sequence[np.ndarray],
    probe_mask: np.ndarray,
) -> Iterator[np.ndarray]:
    """For each group, yield the indices of queries that probe it and may match within their bound.

    ``probe_mask`` has one row per group of points. Distances are computed in float32 and
    underestimated by more than the rounding error, so no query with a match is pruned.
    """
    origin = np.median(queries, axis=0)
    shrink_factor = 1 - 2 * (queries.shape[1] + 3) * float(np.finfo(np.float32).eps)

    def centre_points(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Clipping never increases the distance between two points.
        centred = (points - origin).clip(-_SCREEN_LIMIT, _SCREEN_LIMIT)
        return centred, shrink_factor * (centred**2).sum(axis=1)

    centred, norms = centre_points(queries)
    left = np.column_stack([centred, np.ones(len(centred))]).astype(np.float32)
    limits = bounds + 2 * 10.0**-TIE_DECIMALS - norms
    is_bounded = np.isfinite(bounds)
    for group, mask in zip(groups, probe_mask.astype(bool)):
        centred, norms = centre_points(group)
        right = np.vstack([-2 * centred.T, norms]).astype(np.float32)
        bounded_idx = np.flatnonzero(mask & is_bounded)
        step = max(1, _SCREEN_CELLS // len(group))
        for start in range(0, len(bounded_idx), step):
            rows = bounded_idx[start : start + step]
            mask[rows] = ~((left.take(rows, axis=0) @ right).min(axis=1) > limits[rows])
        yield np.flatnonzero(mask)


def squared_distances(
    points: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each chunk's slice, approximate squared distances to all targets, and squared norms."""
    norms = (points**2).sum(axis=1)
    left = np.column_stack([points, norms, np.ones(len(points))])
    right = np.vstack([-2 * targets.T, np.ones(len(targets)), (targets**2).sum(axis=1)])
    step = max(1, _MATRIX_CELLS // len(targets))
    buffer = np.empty((min(step, len(points)), len(targets)))
    for start in range(0, len(points), step):
        rows = slice(start, start + step)
        yield rows, np.matmul(left[rows], right, out=buffer[: len(left[rows])]), norms[
            rows
        ]


def vectors_to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy()
    return values.reshape(len(vectors), len(values) // max(1, len(vectors)))
