"""Gradient-boosted trees of depth two, with early stopping on validation ROC AUC.

MLlib's boosting only supports early stopping on loss and cannot resume training, so this module
implements histogram-based second-order boosting (Chen and Guestrin, KDD 2016) as a series of Spark
aggregations. Each round subsamples rows and features. For each tree level, the executors build
gradient histograms by node, feature and bin, and the split with the highest gain is chosen.
Histogram size is independent of the row count. Only the root's smaller child is aggregated; its
sibling is derived by histogram subtraction.

Bins are exact quantiles, sampling hashes the row id, and gradients and leaf values are fixed-point
integers, so the model does not depend on how the rows are partitioned.
"""

import logging
import math
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame

from cardsieve.models.scoring import Feature, SavedModel, feature_matrix
from cardsieve.models.trees import build_node_table
from cardsieve.operators.balancing import ClassCounts
from cardsieve.operators.metrics import histogram_auc
from cardsieve.operators.quantiles import compute_order_statistics
from cardsieve.operators.splitting import SEED
from cardsieve.schema import PREDICTORS, to_column_names
from cardsieve.workspace import checkpoint

log = logging.getLogger(__name__)

REPORT_EVERY = 50
BINS = 256
LEAF_UNIT = 2.0**-14

_GRADIENT_UNIT = 2.0**-24
# Number of per-task histograms merged by one reducer; each is 256 kB for 32 features.
_FAN_IN = 64
# About 180 MB of packed training rows for 32 features.
_MOST_ROWS_PER_TASK = 4_000_000
_BLOCK = "split string, ids binary, labels binary, margins binary, bins binary"

_Result = TypeVar("_Result")


@dataclass(frozen=True)
class BoosterSettings:
    """Boosting hyperparameters.

    ``leaf_penalty`` is the L2 penalty. A leaf's weight is the sum of its rows' Hessians, p(1 - p).
    """

    learning_rate: float = 0.039
    row_share: float = 0.8
    feature_share: float = 0.9
    max_rounds: int = 1000
    patience: int = 50
    leaf_penalty: float = 1.0
    min_leaf_weight: float = 1.0
    seed: int = SEED

    def drawn_rows(self, row_ids: np.ndarray, round_no: int) -> np.ndarray:
        """Return a round's row sampling mask, from a row id hash keyed by round and seed."""
        keys = np.random.default_rng([self.seed, round_no, 0]).integers(
            2**64, size=3, dtype="u8"
        )
        hashes = row_ids.view(np.uint64) ^ keys[0]
        for key in keys[1:]:
            hashes = (hashes ^ (hashes >> 32)) * (key | 1)
        return hashes < self.row_share * 2.0**64

    def drawn_features(self, count: int, round_no: int) -> np.ndarray:
        """Return the sorted indices of the features sampled for a round."""
        shuffled = np.random.default_rng([self.seed, round_no, 1]).permutation(count)
        return np.sort(shuffled[: max(1, round(count * self.feature_share))])


@dataclass(frozen=True)
class BoosterFit:
    """Training result: a model of the first ``best_round`` trees, and the AUCs by round.

    Training AUC is recorded for reported rounds only.
    """

    model: SavedModel
    best_round: int
    stop_round: int
    train_auc: dict[int, float | None]
    valid_auc: dict[int, float | None]


class _Block(NamedTuple):
    """A block of rows from one dataset split.

    ``bins`` has shape (features, rows); ``margins`` are in units of ``LEAF_UNIT``.
    """

    split: str
    ids: np.ndarray
    labels: np.ndarray
    margins: np.ndarray
    bins: np.ndarray

    @classmethod
    def unpacked(cls, split: str, *buffers: bytes) -> "_Block":
        ids, labels, margins, bins = map(
            np.frombuffer, buffers, ("i8", "u1", "i4", "u1")
        )
        return cls(split, ids, labels, margins, bins.reshape(-1, len(ids)))

    def on_side(self, parent: "_Split", is_right: bool) -> "_Block":
        indices = np.flatnonzero(parent.goes_right(self.bins) == is_right)
        if len(indices) == len(self.ids):
            return self
        return _Block(
            self.split, *(values.take(indices, axis=-1) for values in self[1:])
        )

    def with_trees(self, trees: Sequence["_Tree"]) -> "_Block":
        return self._replace(
            margins=sum((tree.predict(self.bins) for tree in trees), self.margins)
        )

    def packed(self) -> pa.RecordBatch:
        cells = [self.split, *(values.tobytes() for values in self[1:])]
        return pa.record_batch([[cell] for cell in cells], names=self._fields)


class _Split(NamedTuple):
    """A node split: rows whose feature bin exceeds ``bin_no`` go right. By default all go left."""

    feature: int = 0
    bin_no: int = BINS - 1

    def goes_right(self, bins: np.ndarray) -> np.ndarray:
        return bins[self.feature] > self.bin_no


class _Tree(NamedTuple):
    root: _Split
    left: _Split
    right: _Split
    leaves: np.ndarray

    def predict(self, bins: np.ndarray) -> np.ndarray:
        root_bit = self.root.goes_right(bins)
        child_bit = root_bit & self.right.goes_right(
            bins
        ) | ~root_bit & self.left.goes_right(bins)
        return self.leaves.take(2 * root_bit.view(np.uint8) + child_bit)


def reported_rounds(last_round: int) -> list[int]:
    return [1, *range(REPORT_EVERY, last_round + 1, REPORT_EVERY)]


def fit_booster(
    rows: DataFrame,
    name: str = "booster",
    names: Sequence[str] = PREDICTORS,
    settings: BoosterSettings = BoosterSettings(),
) -> BoosterFit:
    """Fit on the rows whose ``split`` is 'train', with early stopping on the 'valid' rows.

    Missing values are imputed with the training median.
    """
    train_df = rows.filter("split = 'train'")
    counts = ClassCounts.of(train_df)
    prior = math.log((counts.frauds + 0.5) / (counts.non_frauds + 0.5))
    edges = _compute_bin_edges(train_df, names)
    features = tuple(map(Feature, names, edges[:, BINS // 2 - 1].tolist()))
    # Each task adds driver overhead on every pass, so use one per core rather than one per file.
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(num_cores, math.ceil(sum(counts) / _MOST_ROWS_PER_TASK))
    blocks = _pack_blocks(
        rows.filter("split IN ('train', 'valid')"), features, edges
    ).coalesce(num_tasks)

    trees = []
    aucs = {"train": {}, "valid": {}}
    best_round = 1
    while len(trees) < (
        stop_round := min(settings.max_rounds, best_round + settings.patience)
    ):
        # The checkpoint stores the accumulated margins, so each pass applies only the newer trees.
        blocks = checkpoint(blocks)
        first_round = len(trees) + 1
        last_round = min(
            stop_round, REPORT_EVERY * math.ceil(first_round / REPORT_EVERY)
        )
        new_trees = _grow_trees(
            blocks, range(first_round, last_round + 1), len(names), prior, settings
        )
        for round_no, split, auc in _evaluate_auc(blocks, new_trees, first_round):
            aucs[split][round_no] = auc
        for round_no in sorted(
            set(reported_rounds(last_round)) - set(range(first_round))
        ):
            round_aucs = (aucs[split].get(round_no) for split in ("train", "valid"))
            log.info(
                "boosting round %d: train AUC %s, valid AUC %s", round_no, *round_aucs
            )
        best_round = max(
            range(1, last_round + 1),
            key=lambda round_no: aucs["valid"].get(round_no) or 0,
        )
        trees = trees + new_trees
        blocks = _apply_trees(blocks, new_trees)

    nodes = build_node_table(_to_node_rows(trees[:best_round], names, edges))
    model = SavedModel(name, "boosted", prior, features, nodes)
    return BoosterFit(model, best_round, stop_round, aucs["train"], aucs["valid"])


def _grow_trees(
    blocks: DataFrame,
    rounds: range,
    num_features: int,
    prior: float,
    settings: BoosterSettings,
) -> list[_Tree]:
    """Grow one tree per round, using two passes over the training rows for each.

    As in MLlib, the passes aggregate an RDD to avoid repeated query planning. The driver receives
    only the root histogram and the finished tree, regardless of the number of tasks.
    """
    train_rdd = blocks.filter("split = 'train'").rdd.map(tuple).cache()
    trees = []

    def grow_tree(round_no: int) -> _Tree:
        features = settings.drawn_features(num_features, round_no)
        shape = (2, len(features), BINS)

        def build_child_histograms(parent: _Split, is_right: bool) -> RDD:
            """Return per-block gradient and Hessian histograms of a child node's sampled rows."""

            def build_block_histogram(row: tuple) -> np.ndarray:
                block = (
                    _Block.unpacked(*row).on_side(parent, is_right).with_trees(trees)
                )
                return _block_sums(
                    block, prior, settings.drawn_rows(block.ids, round_no), features
                )

            return train_rdd.map(build_block_histogram)

        root_hist = _from_total(
            build_child_histograms(_Split(), False), shape, np.asarray
        )
        root, _ = _find_best_split(root_hist, features, settings)
        # Bins are roughly equal-frequency, so the split bin indicates the smaller child.
        right_is_smaller = root.bin_no >= BINS // 2

        def finalize_tree(hist: np.ndarray) -> _Tree:
            child_hists = (
                (root_hist - hist, hist)
                if right_is_smaller
                else (hist, root_hist - hist)
            )
            splits, leaves = zip(
                *(_find_best_split(h, features, settings) for h in child_hists)
            )
            return _Tree(root, *splits, np.concatenate(leaves))

        return _from_total(
            build_child_histograms(root, right_is_smaller), shape, finalize_tree
        )

    try:
        for round_no in rounds:
            trees.append(grow_tree(round_no))
    finally:
        train_rdd.unpersist()
    return trees


def _from_total(
    sums: RDD, shape: tuple, conclude: Callable[[np.ndarray], _Result]
) -> _Result:
    """Sum arrays and apply ``conclude`` to the total on the executors, collecting only its result.

    ``treeAggregate`` would send one array per task to the driver and do the final merge there.
    """

    def sum_partition(arrays: Iterator[np.ndarray]) -> list[np.ndarray]:
        return [sum(arrays, np.zeros(shape, np.int64))]

    def emit_keyed_sum(
        index: int, arrays: Iterator[np.ndarray]
    ) -> list[tuple[int, np.ndarray]]:
        return [(index // _FAN_IN, *sum_partition(arrays))]

    while (num_partitions := sums.getNumPartitions()) != 1:
        num_reducers = max(1, math.ceil(num_partitions / _FAN_IN))
        sums = (
            sums.mapPartitionsWithIndex(emit_keyed_sum)
            .partitionBy(num_reducers, int)
            .values()
        )
    result_rdd = sums.mapPartitions(sum_partition).map(conclude)
    [result] = result_rdd.collect()
    # Otherwise shuffle files from thousands of passes accumulate until the driver runs GC.
    result_rdd.cleanShuffleDependencies()
    return result


def _block_sums(
    block: _Block, prior: float, row_mask: np.ndarray, features: np.ndarray
) -> np.ndarray:
    prob = 0.5 + 0.5 * np.tanh((prior + LEAF_UNIT * block.margins) / 2)
    grad_stats = np.rint(
        row_mask * [prob - block.labels, prob * (1 - prob)] / _GRADIENT_UNIT
    )
    sums = np.empty((2, len(features), BINS), np.int64)
    for feature_idx, feature in enumerate(features):
        bins = block.bins[feature].astype(np.intp)
        for stat_idx, stat in enumerate(grad_stats):
            sums[stat_idx, feature_idx] = np.bincount(bins, stat, BINS)
    return sums


def _find_best_split(
    sums: np.ndarray, features: np.ndarray, settings: BoosterSettings
) -> tuple[_Split, np.ndarray]:
    """Return a node's highest-gain split and its two leaf values.

    Falls back to a no-op split if no split reduces the loss.
    """

    def newton_step(stats: np.ndarray) -> np.ndarray:
        return -stats[0] / (stats[1] + settings.leaf_penalty)

    def compute_leaf_values(*leaf_stats: np.ndarray) -> np.ndarray:
        steps = settings.learning_rate * newton_step(np.transpose(leaf_stats))
        return np.rint(steps / LEAF_UNIT).astype(np.int32)

    left = sums.cumsum(axis=2) * _GRADIENT_UNIT
    total = left[:, 0, -1]
    right = total[:, None, None] - left
    gains = (
        total[0] * newton_step(total)
        - left[0] * newton_step(left)
        - right[0] * newton_step(right)
    )
    gains[np.minimum(left[1], right[1]) < settings.min_leaf_weight] = 0
    feature_idx, bin_no = divmod(int(gains.argmax()), BINS)
    if gains[feature_idx, bin_no] <= 0:
        return _Split(), compute_leaf_values(total, total)
    split = _Split(int(features[feature_idx]), bin_no)
    return split, compute_leaf_values(
        left[:, feature_idx, bin_no], right[:, feature_idx, bin_no]
    )


def _compute_bin_edges(rows: DataFrame, names: Sequence[str]) -> np.ndarray:
    """Return the inclusive upper edges of each feature's roughly equal-frequency bins."""

    def edge_ranks(count: int) -> list[int]:
        return [(i * count + BINS - 1) // BINS for i in range(1, BINS)]

    order_stats = compute_order_statistics(rows, to_column_names(names), edge_ranks)
    inner_edges = [
        [s.values.get(rank, 0.0) for rank in edge_ranks(s.count)] for s in order_stats
    ]
    return np.pad(inner_edges, [(0, 0), (0, 1)], constant_values=sys.float_info.max)


def _pack_blocks(
    rows: DataFrame, features: Sequence[Feature], edges: np.ndarray
) -> DataFrame:
    """Bin the rows and pack them into blocks, one byte per value, for cheap repeated scans."""
    columns = to_column_names(f.name for f in features)
    fill_values = [f.fill for f in features]

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = feature_matrix([batch[column] for column in columns], fill_values)
            bins = np.array(list(map(np.searchsorted, edges, values)), np.uint8)
            ids = batch["row_id"].to_numpy().astype(np.int64)
            labels = batch["is_fraud"].to_numpy().astype(np.uint8)
            splits = batch["split"].to_numpy(zero_copy_only=False)
            for split in sorted(set(splits)):
                mask = splits == split
                margins = np.zeros(mask.sum(), np.int32)
                yield _Block(
                    split, ids[mask], labels[mask], margins, bins[:, mask]
                ).packed()

    return rows.mapInArrow(pack_batches, _BLOCK)


def _unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
    return (_Block.unpacked(*row.values()) for row in rows)


def _apply_trees(blocks: DataFrame, trees: Sequence[_Tree]) -> DataFrame:
    def update_margins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (block.with_trees(trees).packed() for block in _unpack_blocks(batches))

    return blocks.mapInArrow(update_margins, _BLOCK)


def _evaluate_auc(
    blocks: DataFrame, trees: Sequence[_Tree], first_round: int
) -> list[tuple]:
    """Compute the exact validation AUC after each tree, and the training AUC for reported rounds.

    Margins are integers in a bounded range, so a histogram avoids sorting the rows.
    """
    report_rounds = reported_rounds(first_round + len(trees) - 1)

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split, _, labels, margins, bins in _unpack_blocks(batches):
            for round_no, tree in enumerate(trees, first_round):
                margins = margins + tree.predict(bins)
                if split == "valid" or round_no in report_rounds:
                    keys, counts = np.unique(2 * margins + labels, return_counts=True)
                    yield pa.record_batch(
                        {
                            "round_no": pa.repeat(round_no, len(keys)),
                            "is_valid": pa.repeat(split == "valid", len(keys)),
                            "margin": keys >> 1,
                            "non_frauds": counts * (1 - keys % 2),
                            "frauds": counts * (keys % 2),
                        }
                    )

    schema = "round_no bigint, is_valid boolean, margin int, non_frauds bigint, frauds bigint"
    aucs = histogram_auc(
        blocks.mapInArrow(build_histograms, schema), "margin", ["round_no", "is_valid"]
    )
    return aucs.selectExpr(
        "round_no", "IF(is_valid, 'valid', 'train')", "auc"
    ).collect()


def _to_node_rows(
    trees: Sequence[_Tree], names: Sequence[str], edges: np.ndarray
) -> Iterator[tuple]:
    """Yield the trees as node table rows, converting bin numbers to feature value thresholds."""
    for tree_no, (*splits, leaves) in enumerate(trees):
        for node_no, (feature, bin_no) in enumerate(splits):
            condition = names[feature], edges[feature, bin_no]
            yield tree_no, node_no, False, *condition, 2 * node_no + 1, 2 * node_no + 2, 0.0
        for node_no, leaf in enumerate(leaves, len(splits)):
            yield tree_no, node_no, True, "", 0.0, -1, -1, leaf * LEAF_UNIT
