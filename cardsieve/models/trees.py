"""Vectorized decision tree inference over batches of rows."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NODE_SCHEMA = pa.schema(
    [
        ("tree_no", pa.int64()),
        ("node_no", pa.int64()),
        ("is_leaf", pa.bool_()),
        ("feature_name", pa.string()),
        ("threshold", pa.float64()),
        ("left_no", pa.int64()),
        ("right_no", pa.int64()),
        ("leaf_value", pa.float64()),
    ]
)

# One level of per-row node lookups costs as much as evaluating this many splits on all rows.
_LOOKUP_COST = 14
_MAX_SWEPT_LEVELS = 64


@dataclass(frozen=True)
class Tree:
    """A decision tree stored as arrays indexed by node.

    Leaves point to themselves, so further traversal steps are no-ops for rows already at a leaf.
    The top ``swept_levels`` levels have few nodes, so each of their splits is evaluated on all
    rows. The remaining ``lookup_levels`` levels are traversed by per-row node lookups.
    """

    root: int
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    swept_levels: int
    lookup_levels: int

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row. ``features`` has shape (features, rows).

        A row goes left if its value is at most the threshold.
        """
        num_rows = features.shape[1]
        index_type = np.min_scalar_type(len(self.value)).type

        def evaluate_subtree(node: int, levels: int) -> np.ndarray:
            left, right = self.children[node].tolist()
            if not levels or left == node:
                return index_type(node)
            goes_right = (features[self.feature[node]] > self.threshold[node]).view(
                np.uint8
            )
            left_nodes = evaluate_subtree(left, levels - 1)
            return left_nodes ^ (
                goes_right * (left_nodes ^ evaluate_subtree(right, levels - 1))
            )

        nodes = evaluate_subtree(self.root, self.swept_levels).astype(np.intp)
        for _ in range(self.lookup_levels):
            values = features.take(
                (self.feature * num_rows).take(nodes) + np.arange(num_rows)
            )
            nodes = self.children.take(
                2 * nodes + (values > self.threshold.take(nodes))
            )
        return np.broadcast_to(self.value.take(nodes), num_rows)


def build_node_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from tuples in ``NODE_SCHEMA`` field order."""
    return pa.table([list(column) for column in zip(*rows)], schema=NODE_SCHEMA)


def build_trees(nodes: pa.Table, feature_names: Sequence[str]) -> list[Tree]:
    """Build trees from a ``NODE_SCHEMA`` table, whose rows may be in any order."""
    nodes = nodes.sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
    feature_idx = pc.index_in(nodes["feature_name"], pa.array(feature_names))
    feature = pc.if_else(nodes["is_leaf"], 0, feature_idx)
    if feature.null_count:
        raise ValueError("a tree splits on a feature that its model does not name")
    nodes = nodes.drop_columns("feature_name").append_column("feature", feature)
    columns = {name: nodes[name].to_numpy() for name in nodes.column_names}
    offsets = np.unique(columns["tree_no"], return_index=True)[1]
    return [
        _build_tree({name: column[start:end] for name, column in columns.items()})
        for start, end in zip(offsets, [*offsets[1:], len(nodes)])
    ]


def _build_tree(nodes: dict[str, np.ndarray]) -> Tree:
    is_leaf = nodes["is_leaf"]
    node_no = nodes["node_no"]
    child_no = [
        np.where(is_leaf, node_no, nodes[side]) for side in ("left_no", "right_no")
    ]
    children = np.searchsorted(node_no, np.stack(child_no, axis=1))
    root = int(np.searchsorted(node_no, 0))

    level_nodes = np.array([root])
    savings_by_depth = [0]
    while len(internal_nodes := level_nodes[~is_leaf[level_nodes]]):
        if len(savings_by_depth) > len(node_no):
            raise ValueError(f"tree {nodes['tree_no'][0]} has a cycle")
        savings_by_depth.append(
            savings_by_depth[-1] + _LOOKUP_COST - len(internal_nodes)
        )
        level_nodes = np.unique(children[internal_nodes])
    swept_levels = int(np.argmax(savings_by_depth[:_MAX_SWEPT_LEVELS]))
    lookup_levels = len(savings_by_depth) - 1 - swept_levels
    return Tree(
        root,
        nodes["feature"],
        nodes["threshold"],
        children,
        nodes["leaf_value"],
        swept_levels,
        lookup_levels,
    )
