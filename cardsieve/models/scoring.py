"""Scoring rows on the executors, with a saved model or with a model object of the user's.

Scoring is a projection: it needs no shuffle, and works alike on tables and streams.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, arrow_udf, col, lit, zip_with

from cardsieve.functions.columns import double_array
from cardsieve.functions.numbers import filled, row_mean, sigmoid
from cardsieve.models.trees import Tree, build_trees
from cardsieve.operators.joins import lookup_join
from cardsieve.schema import to_column_names

MODEL_KINDS = ("forest", "boosted", "margin", "linear")

# A power of two changes no rounding, and keeps a sum of extreme terms from becoming inf - inf.
_HEADROOM = 2.0**128


class Model(Protocol):
    """What scoring needs of a saved model, an ensemble or a custom model."""

    name: str
    feature_names: Sequence[str]
    gives_probability: bool

    def score(self) -> Column:
        """The score of a row that has a column for each feature, missing values allowed."""


class Feature(NamedTuple):
    """A model's input. ``center``, ``spread`` and ``weight`` matter to linear models only."""

    name: str
    fill: float
    center: float = 0.0
    spread: float = 1.0
    weight: float = 0.0


@dataclass(frozen=True)
class SavedModel:
    """A model as the model folder holds it. With S the sum of the leaves that a row reaches:

    ``forest``   S / number of trees
    ``boosted``  sigmoid(intercept + S)
    ``margin``   intercept + S, which is no probability
    ``linear``   sigmoid(intercept + sum of weight * (value - center) / spread)
    """

    name: str
    kind: str
    intercept: float
    features: tuple[Feature, ...]
    nodes: pa.Table | None = field(default=None, repr=False)

    def __post_init__(self):
        if self.kind not in MODEL_KINDS:
            raise ValueError(f"model {self.name!r} is of unknown kind {self.kind!r}")
        if not self.features:
            raise ValueError(f"model {self.name!r} has no feature names")
        if self.kind != "linear" and (self.nodes is None or not self.nodes.num_rows):
            raise ValueError(f"model {self.name!r} has no trees")

    @property
    def feature_names(self) -> list[str]:
        return [feature.name for feature in self.features]

    @property
    def gives_probability(self) -> bool:
        return self.kind != "margin"

    @cached_property
    def trees(self) -> list[Tree]:
        return build_trees(self.nodes, self.feature_names)

    def score(self) -> Column:
        if self.kind == "forest":
            return self._leaf_sum() / len(self.trees)
        return self.margin() if self.kind == "margin" else sigmoid(self.margin())

    def margin(self) -> Column:
        """The log-odds of a linear or boosted model, or the raw output of a margin model."""
        if self.kind != "linear":
            return self.intercept + self._leaf_sum()
        # Written out term by term, a few models would be too much code for the JIT compiler.
        values = array(*to_column_names(self.feature_names))
        values = zip_with(values, double_array(f.fill for f in self.features), filled)
        values = zip_with(
            values, double_array(f.center for f in self.features), operator.sub
        )
        slopes = double_array(f.weight / f.spread / _HEADROOM for f in self.features)
        terms = zip_with(values, slopes, operator.mul)
        return self.intercept + _HEADROOM * aggregate(terms, lit(0.0), operator.add)

    def _leaf_sum(self) -> Column:
        """Thousands of nodes are too many for generated code, so numpy evaluates them."""
        trees = self.trees
        fills = [feature.fill for feature in self.features]

        @arrow_udf("double")
        def leaf_sum(*columns: pa.Array) -> pa.Array:
            features = feature_matrix(columns, fills)
            return pa.array(sum(tree.predict(features) for tree in trees))

        return _call_nondeterministic(leaf_sum, self.feature_names)


@dataclass(frozen=True)
class MeanEnsemble:
    """The plain average of some models' probabilities, each with its own fill values."""

    members: Sequence[Model]
    gives_probability = True

    def __post_init__(self):
        if not self.members or not all(
            member.gives_probability for member in self.members
        ):
            raise ValueError("an ensemble needs models that give probabilities")

    @property
    def name(self) -> str:
        return "+".join(member.name for member in self.members)

    @property
    def feature_names(self) -> list[str]:
        return get_feature_names(*self.members)

    def score(self) -> Column:
        return row_mean(member.score() for member in self.members)


class CustomModel:
    """A user's model object, run on blocks of rows in the executors' Python workers.

    The object must be picklable and name its features in ``feature_names`` or, as scikit-learn
    does, ``feature_names_in_``. It gets a matrix with those columns and NaN for missing values.
    ``predict_proba`` returns fraud probabilities, alone or as the last column; an object with
    only ``predict`` is taken to give raw scores.
    """

    def __init__(self, model: object, name: str = "custom"):
        fitted_names = getattr(model, "feature_names_in_", ())
        self.feature_names = list(getattr(model, "feature_names", fitted_names))
        if not self.feature_names:
            raise ValueError(f"model {name!r} has no feature names")
        self.name = name
        self.gives_probability = hasattr(model, "predict_proba")
        self._predict = model.predict_proba if self.gives_probability else model.predict

    def score(self) -> Column:
        predict = self._predict

        @arrow_udf("double")
        def custom_score(*columns: pa.Array) -> pa.Array:
            answer = np.asarray(predict(feature_matrix(columns, np.nan).T), np.float64)
            return pa.array(answer if answer.ndim == 1 else answer[:, -1])

        return _call_nondeterministic(custom_score, self.feature_names)


def get_feature_names(*models: Model) -> list[str]:
    return list(dict.fromkeys(name for model in models for name in model.feature_names))


def with_scores(rows: DataFrame, **models: Model) -> DataFrame:
    """Add one score column per keyword. A feature that the rows lack counts as missing."""
    present = set(rows.columns)
    absent = [
        c
        for c in to_column_names(get_feature_names(*models.values()))
        if c not in present
    ]
    aligned = rows.withColumns(dict.fromkeys(absent, lit(None).cast("double")))
    scores = [model.score().alias(column) for column, model in models.items()]
    return aligned.select("*", *scores).drop(*absent)


def rescale_per_batch(scored: DataFrame, raw_score: str, batch: str) -> DataFrame:
    """Add ``fraud_prob`` for a model without probabilities: the score's place in its batch's range.

    The result depends on which rows share a batch. ``scored`` is read twice.
    """
    extremes = scored.groupBy(batch).agg(
        F.min(raw_score).alias("_lowest"), F.max(raw_score).alias("_highest")
    )
    lowest = col("_lowest")
    highest = col("_highest")
    rescaled = ((col(raw_score) - lowest) / (highest - lowest + 1e-9)).alias(
        "fraud_prob"
    )
    return lookup_join(scored, extremes, batch, "msg_id").select(
        *scored.columns, rescaled
    )


def feature_matrix(
    columns: Sequence[pa.Array], fills: Sequence[float] | float
) -> np.ndarray:
    """A matrix with one row per feature, and ``fills`` in place of missing values."""
    values = np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], np.float64
    )
    return np.where(np.isfinite(values), values, np.reshape(fills, (-1, 1)))


def _call_nondeterministic(function, feature_names: Sequence[str]) -> Column:
    # The mark keeps Catalyst from copying the call into each filter that uses its result.
    return function.asNondeterministic()(*to_column_names(feature_names))
