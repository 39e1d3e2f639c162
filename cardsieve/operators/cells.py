"""A k-means cell index that routes query points to their selected cells for k-NN search.

Target points are sorted by cell and by distance to the cell's centroid, then split into equally
sized *blocks*, regardless of cell skew. A *ring* is the part of a cell that falls in one block.

A *band* is one or more consecutive blocks. A task serializes its queries for a band into a single
row (a *pack*), with a bitmask of the rings that each query probes. The tasks that hold the band
then stream over those packs and search them against its targets.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    expr,
    inline,
    length,
    lit,
    pmod,
    sequence,
)

from cardsieve.functions.identity import random_fraction
from cardsieve.operators.distances import (
    Matches,
    Points,
    closest,
    vectors_to_matrix,
    squared_distances,
    filter_queries_by_bound,
)
from cardsieve.operators.ranking import add_row_numbers
from cardsieve.workspace import checkpoint

# Caps the centroids sent to every task at 16 MB for 32 features. Larger inputs get larger cells.
_MAX_CELLS = 65_536
_SAMPLE_PER_CELL = 64
_SAMPLE_PER_BLOCK = 256
# A visit is one query probing one block. Below this many, replicating a band is not worth the cost.
_FEWEST_VISITS_PER_TASK = 1 << 16
_VISITS_PER_TASK = 1_000_000
# At this width a full task has about as many targets as queries, which minimizes shuffle volume.
_MOST_BLOCKS_PER_BAND = 8
_BITS_PER_PASS = 1 << 26
_PACK = "band bigint, pairs bigint, ids binary, vectors binary, bounds binary, wanted binary"


class Rings(NamedTuple):
    """Ring metadata in index order: cell, block, point count, and minimum and maximum radius."""

    cell: np.ndarray
    block: np.ndarray
    size: np.ndarray
    inner: np.ndarray
    outer: np.ndarray


# Selects the rings to probe, given queries, their squared centroid distances and squared norms.
CellSelector = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray]


class CellIndex:
    """An index over ``count`` points (at least one) with ``id`` and ``vector`` columns."""

    def __init__(self, targets: DataFrame, count: int, cell_rows: int, block_rows: int):
        self.centres = _fit_centres(
            targets, count, min(_MAX_CELLS, math.ceil(count / cell_rows))
        )
        numbered = add_row_numbers(
            checkpoint(self.locate(targets)), ["cell", "radius", "id"], "place"
        )
        self.targets = numbered.withColumn(
            "block", expr(f"(place - 1) div {block_rows}")
        )
        # There is one ring per cell, plus at most one more per block.
        rings = self.targets.groupBy("cell", "block").agg(
            F.count("*"), F.min("radius"), F.max("radius")
        )
        sorted_rings = rings.toArrow().sort_by(
            [("block", "ascending"), ("cell", "ascending")]
        )
        self.rings = Rings(*(column.to_numpy() for column in sorted_rings.columns))

    def locate(self, points: DataFrame) -> DataFrame:
        """Add ``cell``, the index of the nearest centroid, and ``radius``, the distance to it."""
        centroids = self.centres

        @arrow_udf("cell int, radius double")
        def assign_cell(column: pa.Array) -> pa.Array:
            vectors = vectors_to_matrix(column)
            cells = np.zeros(len(column), np.int32)
            for rows, squared, _ in squared_distances(vectors, centroids):
                cells[rows] = squared.argmin(axis=1)
            radii = np.linalg.norm(vectors - centroids[cells], axis=1)
            return pa.StructArray.from_arrays([cells, radii], ["cell", "radius"])

        return points.select("*", inline(F.array(assign_cell("vector"))))

    def packs(
        self, queries: DataFrame, selector: CellSelector, span: int = 1
    ) -> DataFrame:
        """Serialize the queries into packs for each band of ``span`` blocks.

        Queries must have a ``bound`` column. ``pairs`` counts a pack's query-target comparisons.
        """
        centroids, rings = self.centres, self.rings
        band_offsets = np.flatnonzero(
            np.diff(rings.block // span, prepend=-1, append=-1)
        ).tolist()
        step = max(1, _BITS_PER_PASS // len(rings.cell))

        def pack_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in (
                b[i : i + step] for b in batches for i in range(0, len(b), step)
            ):
                points = Points.of(chunk)
                bounds = chunk["bound"].to_numpy()
                distances = squared_distances(points.vectors, centroids)
                selected = np.vstack(
                    [selector(chunk[rows], *args) for rows, *args in distances]
                )
                for band, (start, stop) in enumerate(pairwise(band_offsets)):
                    if (in_band := selected[:, start:stop].any(axis=1)).any():
                        mask = selected[in_band, start:stop]
                        num_pairs = mask.sum(axis=0) @ rings.size[start:stop]
                        arrays = (
                            *points.take(in_band),
                            bounds[in_band],
                            np.packbits(mask.T, axis=1),
                        )
                        yield _row(band, num_pairs, *arrays)

        return queries.mapInArrow(pack_queries, _PACK)

    def search(
        self, queries: DataFrame, selector: CellSelector, k: int, count: int
    ) -> DataFrame:
        """Return each query's k nearest matches per band, within its bound and selected rings.

        ``count``, the number of queries, only affects how the work is partitioned into tasks.
        """
        rings = self.rings
        cores = queries.sparkSession.sparkContext.defaultParallelism
        visits = self._estimate_visits(queries, selector, count)
        span, replicas = plan_bands(
            np.bincount(rings.block, rings.size), visits, count, cores
        )
        first_task = lit(replicas.cumsum() - replicas)[col("band")]
        num_tasks = lit(replicas)[col("band")]

        def pack_targets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Targets are stored sorted by ``place``, so a block arrives in a few contiguous chunks.
            for batch in batches:
                blocks = batch["block"].to_numpy()
                for block in np.unique(blocks).tolist():
                    yield _pack_block(batch.filter(blocks == block), block // span)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            target_chunks = []
            for row in (
                pack.as_py() for batch in batches for pack in batch.to_struct_array()
            ):
                ids = np.frombuffer(row["ids"], np.int64)
                points = Points(
                    ids, np.frombuffer(row["vectors"]).reshape(len(ids), -1)
                )
                if not row["pairs"]:
                    target_chunks.append(points)
                    continue
                if target_chunks:
                    targets = Points(*map(np.concatenate, zip(*target_chunks)))
                    target_chunks = []
                    sizes = rings.size[rings.block // span == row["band"]]
                bits = np.frombuffer(row["wanted"], np.uint8).reshape(len(sizes), -1)
                mask = np.unpackbits(bits, axis=1, count=len(ids))
                yield _search_band(
                    points, np.frombuffer(row["bounds"]).copy(), mask, targets, sizes, k
                )

        target_packs = self.targets.mapInArrow(
            pack_targets, f"{_PACK}, place bigint"
        ).withColumn("task", explode(sequence(first_task, first_task + num_tasks - 1)))
        query_packs = self.packs(queries, selector, span).withColumn(
            "task", first_task + pmod(F.hash("ids"), num_tasks)
        )
        all_packs = target_packs.unionByName(query_packs, allowMissingColumns=True)
        partitioned = all_packs.repartitionById(
            int(replicas.sum()), col("task").cast("int")
        )
        targets_first = partitioned.sortWithinPartitions("pairs", "place")
        return targets_first.mapInArrow(search_partition, Matches.SCHEMA)

    def _estimate_visits(
        self, queries: DataFrame, selector: CellSelector, count: int
    ) -> np.ndarray:
        """Estimate from a sample how many queries probe each block."""
        visits = np.zeros(self.rings.block[-1] + 1)
        fraction = min(1.0, _SAMPLE_PER_BLOCK * len(visits) / count)
        packs = self.packs(
            queries.filter(random_fraction("id", "visits", 0) < fraction), selector
        )
        for block, id_bytes in (
            packs.groupBy("band").agg(F.sum(length("ids"))).collect()
        ):
            visits[block] = id_bytes / np.dtype(np.int64).itemsize / fraction
        return visits


def plan_bands(
    sizes: np.ndarray, visits: np.ndarray, num_queries: int, cores: int
) -> tuple[int, np.ndarray]:
    """Return the blocks per band and each band's task count, given block sizes and visit counts.

    A query is shuffled once per band that it probes, and a band once per task that holds it.
    Bands are widened for as long as that significantly reduces the total shuffle volume.
    """
    visits_per_task = np.clip(
        visits.sum() / cores, _FEWEST_VISITS_PER_TASK, _VISITS_PER_TASK
    )

    def sum_by_band(per_block: np.ndarray, span: int) -> np.ndarray:
        return np.add.reduceat(per_block, np.arange(0, len(per_block), span))

    def count_tasks(span: int) -> np.ndarray:
        return (
            np.ceil(sum_by_band(visits, span) / visits_per_task)
            .clip(1)
            .astype(np.int64)
        )

    def shuffle_cost(span: int) -> float:
        return sum_by_band(visits, span).clip(max=num_queries).sum() + count_tasks(
            span
        ) @ sum_by_band(sizes, span)

    span = 1
    while span < _MOST_BLOCKS_PER_BAND and shuffle_cost(2 * span) < 0.9 * shuffle_cost(
        span
    ):
        span *= 2
    return span, count_tasks(span)


def _search_band(
    queries: Points,
    bounds: np.ndarray,
    probe_mask: np.ndarray,
    targets: Points,
    sizes: np.ndarray,
    k: int,
) -> pa.RecordBatch:
    """Search each ring of a band with the queries that probe it and may have a match in it."""
    rings = [
        targets.take(slice(stop - size, stop))
        for stop, size in zip(sizes.cumsum(), sizes)
    ]
    candidates = filter_queries_by_bound(
        queries.vectors, bounds, [ring.vectors for ring in rings], probe_mask
    )
    matches = []
    for ring, query_idx in zip(rings, candidates):
        if len(query_idx):
            query_bounds = bounds[query_idx]
            matches.append(closest(queries.take(query_idx), query_bounds, ring, k))
            bounds[query_idx] = query_bounds
    return Matches.best_of(matches, k).to_batch()


def _pack_block(batch: pa.RecordBatch, band: int) -> pa.RecordBatch:
    """Pack consecutive points of a block, with zero ``pairs`` and the first point's ``place``."""
    points, empty = Points.of(batch), np.zeros(0)
    return _row(band, 0, *points, empty, empty).append_column(
        "place", batch["place"][:1]
    )


def _row(band: int, num_pairs: int, *arrays: np.ndarray) -> pa.RecordBatch:
    values = band, int(num_pairs), *(array.tobytes() for array in arrays)
    names = [field.split()[0] for field in _PACK.split(", ")]
    return pa.record_batch([[value] for value in values], names=names)


def _fit_centres(points: DataFrame, count: int, num_cells: int) -> np.ndarray:
    """Fit centroids on a sample. Their quality affects performance, never an exact result."""
    fraction = _SAMPLE_PER_CELL * num_cells / count
    sample = points.filter(random_fraction("id", "centres", 0) < fraction).selectExpr(
        "transform(vector, x -> greatest(-1e100, least(1e100, x))) AS features"
    )
    # Deduplicate the sample because MLlib fails if two initial centroids are equal.
    distinct_sample = checkpoint(sample.distinct())
    num_cells = min(num_cells, distinct_sample.count())
    if num_cells == 1:
        return np.array(distinct_sample.first())
    model = KMeans(k=num_cells, initMode="random", maxIter=6, seed=0).fit(
        distinct_sample
    )
    return _sort_spatially(np.array(model.clusterCenters()))


def _sort_spatially(centroids: np.ndarray) -> np.ndarray:
    """Sort by recursive bisection on the highest-variance feature so nearby cells share blocks."""
    if len(centroids) <= 2:
        return centroids
    halves = np.array_split(
        centroids[centroids[:, centroids.var(axis=0).argmax()].argsort()], 2
    )
    return np.vstack([_sort_spatially(half) for half in halves])
