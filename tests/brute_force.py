"""Brute-force reference implementations for verifying the library's Spark results."""

import json
import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np

from cardsieve.models.booster import BINS, BoosterSettings
from cardsieve.models.scoring import SavedModel
from cardsieve.schema import FIELDS


def auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def neighbours(points: np.ndarray, k: int) -> list[list[int]]:
    """Return the indices of each point's k nearest neighbours, breaking ties by lower index."""
    neighbour_indices = []
    for i, point in enumerate(points):
        order = np.argsort(((points - point) ** 2).sum(axis=1).round(10), kind="stable")
        neighbour_indices.append(order[order != i][:k].tolist())
    return neighbour_indices


def boosted_margins(
    ids: np.ndarray, values: np.ndarray, labels: np.ndarray, settings: BoosterSettings
) -> Iterator[np.ndarray]:
    """Yield per-row log-odds after each round, trying all quantile splits of sampled features."""
    quantiles = np.arange(1, BINS) / BINS
    thresholds = [
        np.quantile(c[np.isfinite(c)], quantiles, method="inverted_cdf")
        for c in values.T
    ]
    values = np.where(
        np.isfinite(values), values, [edges[BINS // 2 - 1] for edges in thresholds]
    )
    margins = np.full(
        len(ids), math.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))
    )
    for round_no in range(1, settings.max_rounds + 1):
        prob, sample_mask = 1 / (1 + np.exp(-margins)), settings.drawn_rows(
            ids, round_no
        )
        gradient, hessian = sample_mask * (prob - labels), sample_mask * prob * (
            1 - prob
        )
        features = settings.drawn_features(len(thresholds), round_no)

        def leaf_value(mask: np.ndarray) -> float:
            return -(gradient @ mask) / (hessian @ mask + settings.leaf_penalty)

        def find_best_split(mask: np.ndarray) -> Sequence[np.ndarray]:
            left_masks = (
                values[:, feature] <= t
                for feature in features
                for t in thresholds[feature]
            )
            splits = ((mask & left, mask & ~left) for left in left_masks)
            valid_splits = (
                s
                for s in splits
                if min(map(hessian.dot, s)) >= settings.min_leaf_weight
            )
            return min(
                [[mask], *valid_splits],
                key=lambda s: sum(gradient @ m * leaf_value(m) for m in s),
            )

        leaves = (
            leaf
            for child in find_best_split(np.ones_like(sample_mask))
            for leaf in find_best_split(child)
        )
        margins = margins + settings.learning_rate * sum(
            leaf * leaf_value(leaf) for leaf in leaves
        )
        yield margins


def fault(payload: bytes | None) -> tuple[str | None, str | None]:
    """Validate a payload and return its ``(fault, bad_field)``."""
    if not (payload or b"").strip(b" \t\r\n"):
        return "empty", None
    try:
        event = json.loads(payload.decode())
    except ValueError:
        return "malformed", None
    if not isinstance(event, dict):
        return "malformed", None
    for name in FIELDS:
        if type(event.get(name)) not in (int, float, type(None)):
            return "bad_type", name
    return None, None


def score(model: SavedModel, event: Mapping[str, float | None]) -> float:
    def get_or_impute(name: str, fill_value: float) -> float:
        value = event.get(name)
        return value if value is not None and math.isfinite(value) else fill_value

    values = {
        feature.name: get_or_impute(feature.name, feature.fill)
        for feature in model.features
    }
    if model.kind == "linear":
        terms = [
            f.weight * (values[f.name] - f.center) / f.spread for f in model.features
        ]
    else:
        nodes = {
            (node["tree_no"], node["node_no"]): node for node in model.nodes.to_pylist()
        }
        terms = []
        for tree_no in {tree_no for tree_no, _ in nodes}:
            node = nodes[tree_no, 0]
            while not node["is_leaf"]:
                goes_left = values[node["feature_name"]] <= node["threshold"]
                node = nodes[tree_no, node["left_no" if goes_left else "right_no"]]
            terms.append(node["leaf_value"])
    if model.kind == "forest":
        return sum(terms) / len(terms)
    margin = model.intercept + sum(terms)
    return margin if model.kind == "margin" else 0.5 + 0.5 * math.tanh(margin / 2)
