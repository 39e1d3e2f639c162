"""Near-duplicate search over 64-bit fingerprints using a pivot distance table.

The table holds each fingerprint's Hamming distances to 65 reference fingerprints (pivots). By the
triangle inequality, the largest difference between two fingerprints' pivot distances is a lower
bound on their distance. Pairs that exceed the threshold in any coordinate are pruned, and the
remaining candidates are verified with a popcount, so the search is exact.

Pivot distances also provide the blocking keys. The *far* pivots are 32 bits apart and prune most
pairs, but a grid over their coordinates would replicate every row into many cells. The *near*
pivots each differ from a base pivot in a disjoint pair of bits, so flipping one bit of a
fingerprint changes only one of its near coordinates relative to the base. When these coordinates
are split into ``max_distance + 3`` groups, near-duplicates match in at least three whole groups.
Each combination of three groups therefore defines a *cell*, and only rows that share a cell are
compared.

A large cluster of near-duplicates skews a few cells. Its fingerprints are blocked by *Hamming
ball* instead: two near-duplicates are both within half their distance of some midpoint, so the
ball around each such midpoint replaces the cell. At a distance of two bits, each fingerprint is in
65 balls and each ball holds at most 65 fingerprints, so the cost is linear in the cluster size.
"""

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cardsieve.llm.arrays import lengths_to_offsets, expand_spans
from cardsieve.llm.components import merge_roots
from cardsieve.operators.joins import lookup_join

TILE_ROWS = 1024

BASE_PIVOT = 0
NEAR_PIVOTS = np.array([0b11 << shift for shift in range(0, 64, 2)], np.uint64).view(
    np.int64
)
# Rows of the Walsh-Hadamard matrix of order 64.
FAR_PIVOTS = np.array(
    [
        sum((row & bit).bit_count() % 2 << bit for bit in range(64))
        for row in range(1, 64, 2)
    ],
    np.uint64,
).view(np.int64)
PIVOTS = np.concatenate([FAR_PIVOTS, [BASE_PIVOT], NEAR_PIVOTS])

_BITS = 64
_MATCHING_GROUPS = 3
# Replicating a fingerprint to this many balls costs about as much as comparing it with one tile.
_BALLS_PER_TILE = 64
_PAIRS_PER_BATCH = 1 << 20


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges that connect distinct, near-duplicate ``fingerprint`` values.

    The edges form the same connected components as all pairs within ``max_distance`` would. Each
    task reduces the pairs found in a batch to at most one edge per fingerprint.
    """
    blocks = build_candidate_blocks(fingerprints, max_distance, tile_rows)
    sorted_blocks = blocks.repartition("block").sortWithinPartitions("block")

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_ids, values in _rebatch_by_block(batches):
            nodes, node_indices = np.unique(values, return_inverse=True)
            roots = np.arange(len(nodes))
            for left, right in iter_candidate_pairs(
                block_ids, compute_pivot_distances(values), max_distance
            ):
                is_match = hamming_distance(values[left], values[right]) <= max_distance
                roots = merge_roots(
                    roots, node_indices[left[is_match]], node_indices[right[is_match]]
                )
            is_non_root = nodes[roots] != nodes
            yield pa.record_batch(
                {"fingerprint": nodes[is_non_root], "other": nodes[roots[is_non_root]]}
            )

    return sorted_blocks.mapInArrow(
        find_partition_edges, "fingerprint bigint, other bigint"
    )


def build_candidate_blocks(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return (``block``, ``fingerprint``) rows where every near-duplicate pair shares a block.

    Block sizes are bounded. A cell with up to ``tile_rows`` rows forms one block, and larger cells
    fall back to Hamming balls. Beyond a distance of two bits the balls are large too, so a cell is
    split into tiles instead when that is cheaper.
    """
    if not 0 <= max_distance <= len(NEAR_PIVOTS) - _MATCHING_GROUPS:
        raise ValueError(f"cannot search at a distance of {max_distance} bits")
    cells = _explode_cells(fingerprints, max_distance)
    tile_counts = cells.groupBy("cell").agg(ceil(count("*") / tile_rows).alias("tiles"))
    sized_cells = lookup_join(
        cells, tile_counts.filter("tiles > 1"), "cell", "fingerprint", "left"
    )
    sized_cells = sized_cells.fillna({"tiles": 1})

    radius = math.ceil(max_distance / 2)
    balls_per_fingerprint = sum(math.comb(_BITS, flips) for flips in range(radius + 1))
    is_skewed = col("tiles") > max(1.0, balls_per_fingerprint / _BALLS_PER_TILE)
    skewed_fingerprints = sized_cells.filter(is_skewed).select("fingerprint").distinct()
    return _explode_tile_pairs(sized_cells.filter(~is_skewed)).union(
        _explode_hamming_balls(skewed_fingerprints, radius)
    )


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).view(np.int8)


def compute_pivot_distances(fingerprints: np.ndarray) -> np.ndarray:
    """Return a (pivot, fingerprint) matrix of Hamming distances."""
    return hamming_distance(PIVOTS[:, None], fingerprints)


def iter_candidate_pairs(
    block_ids: np.ndarray, pivot_distances: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield same-block row index pairs whose coordinates all differ by at most ``max_distance``.

    Rows are sorted by the first coordinate, so the pairs it prunes are never generated.
    """
    keys = np.unique(block_ids, return_inverse=True)[1] * 256 + pivot_distances[0]
    order = np.argsort(keys, kind="stable")
    positions = np.arange(len(order))
    pair_counts = (
        np.searchsorted(keys[order], keys[order] + max_distance, "right")
        - positions
        - 1
    )
    batch_boundaries = (
        np.flatnonzero(
            np.diff(lengths_to_offsets(pair_counts)[:-1] // _PAIRS_PER_BATCH)
        )
        + 1
    )
    for batch_positions in np.split(positions, batch_boundaries):
        left = order[np.repeat(batch_positions, pair_counts[batch_positions])]
        right = order[expand_spans(batch_positions + 1, pair_counts[batch_positions])]
        for coordinate in pivot_distances[1:]:
            is_candidate = np.abs(coordinate[left] - coordinate[right]) <= max_distance
            left = left[is_candidate]
            right = right[is_candidate]
        yield left, right


def _explode_cells(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Explode each fingerprint into one row per ``cell`` it belongs to."""

    def distance_to(pivot: int) -> Column:
        return bit_count(col("fingerprint").bitwiseXOR(lit(pivot).cast("bigint")))

    relative_distances = [
        distance_to(pivot) - distance_to(BASE_PIVOT) for pivot in NEAR_PIVOTS.tolist()
    ]
    num_groups = max_distance + _MATCHING_GROUPS
    groups = {
        f"group_{n}": xxhash64(lit(n), *relative_distances[n::num_groups])
        for n in range(num_groups)
    }
    cell_keys = [
        xxhash64(*group_names) for group_names in combinations(groups, _MATCHING_GROUPS)
    ]
    return fingerprints.withColumns(groups).select(
        "fingerprint", explode(array(*cell_keys)).alias("cell")
    )


def _explode_tile_pairs(cells: DataFrame) -> DataFrame:
    """Replicate each row to one block per pairing of its tile with any tile in the same cell."""
    tile = pmod(xxhash64("fingerprint"), col("tiles"))
    partner_tile = col("partner")
    block_id = xxhash64("cell", least(tile, partner_tile), greatest(tile, partner_tile))
    tile_pairs = cells.withColumn(
        "partner", explode(sequence(lit(0), col("tiles") - 1))
    )
    return tile_pairs.select(block_id.alias("block"), "fingerprint")


def _explode_hamming_balls(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Explode each fingerprint into one row per value within ``radius`` bits, used as ``block``."""
    balls = fingerprints.selectExpr(
        "fingerprint AS block", "fingerprint", f"{_BITS} AS bit"
    )
    # Flip bits in descending order to avoid generating duplicates; -1 means no flip.
    lower_bit = expr("explode(sequence(-1, greatest(bit - 1, -1)))")
    flipped = expr("IF(bit < 0, block, block ^ shiftleft(1L, bit))")
    for _ in range(radius):
        balls = balls.withColumn("bit", lower_bit).withColumn("block", flipped)
    return balls.drop("bit")


def _rebatch_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch input sorted by block so that no block spans two batches.

    Each output is a (2, n) array of block ids and fingerprints.
    """
    buffered = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack([buffered, [column.to_numpy() for column in batch.columns]])
        complete_blocks, buffered = np.hsplit(
            rows, [np.searchsorted(rows[0], rows[0, -1])]
        )
        yield complete_blocks
    yield buffered
