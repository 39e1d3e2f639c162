"""Exact and approximate k-nearest-neighbour search by Euclidean distance, using a cell index.

``points`` must have a unique ``id`` and a finite ``vector``, and is scanned several times. Both
searches return up to ``k`` neighbours per point, excluding the point itself, as rows of ``id``,
``neighbour_rank`` (1-based), ``neighbour_id`` and ``distance``. Squared distances that are equal
to ten decimal places are treated as ties and ordered by ascending id.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, sqrt, when

from cardsieve.functions.identity import random_key
from cardsieve.operators.cells import CellIndex, CellSelector, Rings
from cardsieve.operators.distances import (
    ROUNDING_TOLERANCE,
    TIE_DECIMALS,
    Matches,
    Points,
    closest,
    squared_distances,
)
from cardsieve.workspace import checkpoint

NeighbourSearch = Callable[[DataFrame, int], DataFrame]

# About 4 MB for 32 features.
BLOCK_ROWS = 16_384
CELL_ROWS = 256
PROBES = 24
MIN_RECALL = 0.85

_MAX_RINGS_PER_EXACT_BLOCK = 32
_RECALL_SAMPLE_SIZE = 1000
_INFINITE_BOUND_EXPR = "double('inf') AS bound"


def nearest_neighbours(
    points: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Find the exact k nearest neighbours (Lu, Shen, Chen and Ooi, VLDB 2012).

    Each point's own ring is searched first, giving an upper bound on its k-th neighbour distance.
    Other rings are searched only if they could contain a closer point. In high dimensions few
    rings can be pruned, and the cost approaches that of a brute-force search.
    """
    num_points = points.count()
    if num_points <= block_rows:
        return _select_top_k(_search_broadcast_block(points, k), k)
    index = build_index(
        points, k, max(1, block_rows // _MAX_RINGS_PER_EXACT_BLOCK), block_rows
    )
    own_ring_df, queries_df = search_own_ring(index, points, k, num_points)
    return _select_top_k(
        own_ring_df.union(
            index.search(queries_df, make_bounded_ring_selector(index), k, num_points)
        ),
        k,
    )


def approximate_neighbours(
    points: DataFrame,
    k: int,
    probes: int = PROBES,
    min_recall: float = MIN_RECALL,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Find approximate nearest neighbours by searching each point's ``probes`` nearest cells.

    The cost per point is fixed. If the recall estimated on a sample is below ``min_recall``, the
    probe count is increased for all points to reach it.
    """
    num_points = points.count()
    if not num_points:
        return _select_top_k(points.sparkSession.createDataFrame([], Matches.SCHEMA), k)
    index = build_index(points, k, cell_rows, BLOCK_ROWS)
    # Probing more than k non-empty cells guarantees enough neighbours for every point.
    probes = max(
        probes, k + 1, estimate_probes_for_recall(index, points, k, min_recall)
    )
    queries_df = _repartition_query_points(points).selectExpr(
        "id", "vector", _INFINITE_BOUND_EXPR
    )
    return _select_top_k(
        index.search(
            queries_df, make_nearest_cell_selector(index, probes), k, num_points
        ),
        k,
    )


def build_index(
    points: DataFrame, k: int, cell_rows: int, block_rows: int
) -> CellIndex:
    """Build a cell index of the points that can be among any point's k nearest neighbours."""
    targets_df = checkpoint(_get_candidate_neighbours(points, k))
    return CellIndex(targets_df, targets_df.count(), cell_rows, block_rows)


def search_own_ring(
    index: CellIndex, points: DataFrame, k: int, num_points: int
) -> tuple[DataFrame, DataFrame]:
    """Return the matches in each point's own ring, and the points with the resulting ``bound``."""
    rings = index.rings
    located_df = checkpoint(index.locate(points))
    unbounded_df = located_df.selectExpr("*", _INFINITE_BOUND_EXPR)
    matches_df = checkpoint(
        index.search(
            unbounded_df,
            lambda queries, *_: _is_own_ring(queries, rings),
            k,
            num_points,
        )
    )
    kth_distance_df = matches_df.groupBy("id").agg(
        when(count("*") == k, F.max("tie_key")).alias("bound")
    )
    # Union and window reuse the repartition shuffle to attach bounds; a join would add another.
    combined_df = _repartition_query_points(
        located_df.unionByName(kth_distance_df, allowMissingColumns=True)
    )
    bounded_df = combined_df.withColumn(
        "bound", F.max("bound").over(Window.partitionBy("id"))
    )
    return matches_df, bounded_df.filter("cell IS NOT NULL").fillna(
        float("inf"), ["bound"]
    )


def make_bounded_ring_selector(index: CellIndex) -> CellSelector:
    """Return a selector for the rings that cannot be pruned, excluding the query's own ring.

    A ring is pruned if its cell boundary lies beyond the query's distance bound, or if the query's
    distance to the cell centre differs from every radius in the ring by more than that bound.
    Pruning is conservative: rings within rounding tolerance are still searched.
    """
    centres, rings = index.centres, index.rings

    def select_rings(
        queries: pa.RecordBatch, sq_dists: np.ndarray, norms: np.ndarray
    ) -> np.ndarray:
        bounds = queries["bound"].to_numpy()[:, None] + 10.0**-TIE_DECIMALS
        tolerance = 64 * ROUNDING_TOLERANCE * (norms[:, None] + bounds + sq_dists)
        _, inter_centre_sq_dists, _ = next(
            squared_distances(centres[sq_dists.argmin(axis=1)], centres)
        )
        excess_sq_dists = sq_dists - sq_dists.min(axis=1, keepdims=True) - tolerance
        pruned_by_boundary = excess_sq_dists > 2 * np.sqrt(
            bounds * (inter_centre_sq_dists + tolerance)
        )

        min_dists = np.sqrt((sq_dists - tolerance).clip(0))[:, rings.cell]
        max_dists = np.sqrt((sq_dists + tolerance).clip(0))[:, rings.cell]
        search_radius = np.sqrt(bounds) + 64 * ROUNDING_TOLERANCE * rings.outer
        pruned_by_radius = (min_dists - rings.outer > search_radius) | (
            rings.inner - max_dists > search_radius
        )
        return ~(
            pruned_by_boundary[:, rings.cell]
            | pruned_by_radius
            | _is_own_ring(queries, rings)
        )

    return select_rings


def make_nearest_cell_selector(index: CellIndex, probes: int) -> CellSelector:
    """Return a selector for all rings in the ``probes`` nearest non-empty cells."""
    non_empty_cells, ring_to_cell_idx = np.unique(index.rings.cell, return_inverse=True)
    probes = min(probes, len(non_empty_cells))

    def select_rings(
        queries: pa.RecordBatch, sq_dists: np.ndarray, norms: np.ndarray
    ) -> np.ndarray:
        nearest_idx = np.argpartition(sq_dists[:, non_empty_cells], probes - 1, axis=1)[
            :, :probes
        ]
        cell_mask = np.zeros((len(queries), len(non_empty_cells)), bool)
        np.put_along_axis(cell_mask, nearest_idx, True, axis=1)
        return cell_mask[:, ring_to_cell_idx]

    return select_rings


def estimate_probes_for_recall(
    index: CellIndex, points: DataFrame, k: int, target_recall: float
) -> int:
    """Estimate from a sample of points how many cells to probe to reach ``target_recall``."""
    sample_df = points.orderBy(random_key("id", "recall", 0)).limit(_RECALL_SAMPLE_SIZE)
    sample = Points.of(sample_df.toArrow())

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = []
        bounds = np.full(len(sample.ids), np.inf)
        for batch in batches:
            top_k = [
                Matches.best_of(
                    [*top_k, closest(sample, bounds, Points.of(batch), k)], k
                )
            ]
        yield from map(Matches.to_batch, top_k)

    ground_truth_df = _select_top_k(
        index.targets.select("id", "vector").mapInArrow(
            search_partition, Matches.SCHEMA
        ),
        k,
    )
    cells_df = index.targets.selectExpr("id AS neighbour_id", "cell")
    vectors_by_id = dict(zip(*sample))
    required_probes = [0]
    for row in cells_df.join(broadcast(ground_truth_df), "neighbour_id").collect():
        with np.errstate(over="ignore"):
            sq_dists = ((index.centres - vectors_by_id[row.id]) ** 2).sum(axis=1)
        required_probes.append(np.sum(sq_dists <= sq_dists[row.cell]))
    return int(np.quantile(required_probes, target_recall, method="higher"))


def _is_own_ring(queries: pa.RecordBatch, rings: Rings) -> np.ndarray:
    cells, radii = (queries[name].to_numpy()[:, None] for name in ("cell", "radius"))
    return (cells == rings.cell) & (rings.inner <= radii) & (radii <= rings.outer)


def _search_broadcast_block(points: DataFrame, k: int) -> DataFrame:
    """Search without an index by sending all candidates to every task. They must fit one block."""
    block = Points.of(_get_candidate_neighbours(points, k).toArrow())

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield closest(
                Points.of(batch), np.full(len(batch), np.inf), block, k
            ).to_batch()

    return points.select("id", "vector").mapInArrow(search_partition, Matches.SCHEMA)


def _get_candidate_neighbours(points: DataFrame, k: int) -> DataFrame:
    """Keep the k + 1 lowest ids per distinct vector; further duplicates can never be neighbours.

    Spark also applies the limit before the shuffle, so a heavily duplicated vector causes no skew.
    """
    row_number = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    return (
        points.withColumn("copy_no", row_number)
        .filter(f"copy_no <= {k + 1}")
        .select("id", "vector")
    )


def _repartition_query_points(points: DataFrame) -> DataFrame:
    """Repartition query points across all cores, as they are compute-heavy for their size.

    Sorting ensures that a task retried after an executor loss produces the same batches.
    """
    num_partitions = 2 * points.sparkSession.sparkContext.defaultParallelism
    return points.repartition(num_partitions, "id").sortWithinPartitions("id")


def _select_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("id").orderBy("tie_key", "neighbour_id")
    )
    return matches_df.select(
        "id",
        rank.alias("neighbour_rank"),
        "neighbour_id",
        sqrt("squared").alias("distance"),
    ).filter(col("neighbour_rank") <= k)
