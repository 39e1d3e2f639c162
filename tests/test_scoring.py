"""Tests for saved models, custom models and the model registry."""

import math
from dataclasses import replace

import numpy as np
import pytest

from cardsieve.folders import Folder
from cardsieve.models.registry import ModelFolder
from cardsieve.models.scoring import (
    CustomModel,
    Feature,
    MeanEnsemble,
    SavedModel,
    rescale_per_batch,
    with_scores,
)
from cardsieve.models.trees import build_node_table
from cardsieve.operators.frames import create_local_frame
from cardsieve.plans.scoring import score_with_first_deployed
from cardsieve.schema import PREDICTORS, to_column_name
from tests import brute_force
from tests.builders import make_messages_df, make_synthetic_history, make_stump_model
from tests.compare import collect_rows, collect_values


def generate_random_tree(rng, depth, leaf_chance, node_id=0):
    if not depth or rng.random() < leaf_chance:
        return [(0, node_id, True, "", 0.0, -1, -1, rng.random())]
    left, right = 2 * node_id + 2, 2 * node_id + 1
    split = (PREDICTORS[rng.integers(3)], float(rng.integers(-2, 3)))
    return [
        *generate_random_tree(rng, depth - 1, leaf_chance, left),
        (0, node_id, False, *split, left, right, 0.0),
        *generate_random_tree(rng, depth - 1, leaf_chance, right),
    ]


@pytest.mark.parametrize(("depth", "leaf_chance"), [(0, 0), (2, 0), (9, 0), (14, 0.35)])
def test_tree_predictions_match_brute_force_traversal(depth, leaf_chance):
    rng = np.random.default_rng(4)
    nodes = build_node_table(generate_random_tree(rng, depth, leaf_chance))
    model = SavedModel(
        "m", "forest", 0.0, tuple(Feature(n, 0.0) for n in PREDICTORS[:3]), nodes
    )
    values = rng.integers(-3, 4, (3, 60)).astype(float)
    expected = [
        brute_force.score(model, dict(zip(PREDICTORS, row))) for row in values.T
    ]
    assert model.trees[0].predict(values).tolist() == expected


def test_all_saved_model_types_match_brute_force(spark, tiny_data):
    models = {
        model.name: model for model in ModelFolder(Folder(spark, tiny_data)).load_all()
    }
    assert {model.kind for model in models.values()} == {
        "forest",
        "boosted",
        "margin",
        "linear",
    }
    for row in with_scores(make_synthetic_history(spark, 20), **models).collect():
        event = {name: row[to_column_name(name)] for name in PREDICTORS}
        for name, model in models.items():
            assert row[name] == pytest.approx(brute_force.score(model, event))


def test_linear_model_returns_valid_probability_for_extreme_values(spark):
    features = (Feature("V1", 0.0, 0.0, 0.1, 4.0), Feature("V2", 0.0, 0.0, 0.1, -3.0))
    df = create_local_frame(
        spark, [(1e308, 1e308), (-1e308, -1e308)], "v1 double, v2 double"
    )
    scored_df = with_scores(df, score=SavedModel("m", "linear", 0.0, features))
    assert collect_values(scored_df, "score", "v1") == [0.0, 1.0]


def test_ensemble_averages_scores_and_imputes_missing_features(spark):
    ensemble = MeanEnsemble(
        [make_stump_model(high=0.75), make_stump_model(low=0.25, on="account_age")]
    )
    scored_df = with_scores(
        create_local_frame(spark, [[1.0]], "v1 double"), score=ensemble
    )
    assert collect_rows(scored_df) == [(1.0, 0.5)]


def test_custom_model_receives_features_in_declared_order_with_nan_for_missing(spark):
    class FirstFeatureClassifier:
        feature_names_in_ = np.array(["V2", "V1"])

        def predict_proba(self, features):
            fraud_prob = np.where(np.isnan(features[:, 0]), 0.5, features[:, 0])
            return np.column_stack([1 - fraud_prob, fraud_prob])

    df = create_local_frame(
        spark, [(1.0, 0.25), (2.0, math.inf), (3.0, None)], "v1 double, v2 double"
    )
    scored_df = with_scores(df, score=CustomModel(FirstFeatureClassifier()))
    assert collect_values(scored_df, "score", "v1") == [0.25, 0.5, 0.5]


def test_raw_scores_are_rescaled_per_batch(spark):
    rows = [(0, 1, -2.0), (1, 1, 0.0), (2, 1, 6.0), (3, 2, 5.0), (4, 2, 5.0)]
    scored_df = create_local_frame(
        spark, rows, "msg_id bigint, batch bigint, raw double"
    )
    rescaled = collect_values(
        rescale_per_batch(scored_df, "raw", "batch"), "fraud_prob", "msg_id"
    )
    assert rescaled == pytest.approx([0, 0.25, 1, 0, 0])


def test_invalid_models_are_rejected():
    with pytest.raises(ValueError, match="no feature names"):
        replace(make_stump_model(), features=())
    with pytest.raises(ValueError, match="no feature names"):
        CustomModel(object())
    with pytest.raises(ValueError, match="does not name"):
        replace(make_stump_model(), features=(Feature("V2", 0.0),)).score()
    with pytest.raises(ValueError, match="cycle"):
        replace(
            make_stump_model(),
            nodes=build_node_table([(0, 0, False, "V1", 0.0, 0, 0, 0.0)]),
        ).score()
    with pytest.raises(ValueError, match="give probabilities"):
        MeanEnsemble([make_stump_model(kind="margin")])


def test_saved_version_is_inactive_until_promoted_and_can_be_rolled_back(models):
    model_v1 = make_stump_model(high=0.6)
    model_v2 = make_stump_model(high=0.7)
    models.deploy(model_v1)
    version = models.save(model_v2)
    assert models.load("forest") == model_v1
    models.promote("forest", version)
    assert models.load("forest") == model_v2
    models.promote("forest", 1)
    assert models.load_all() == [model_v1]


def test_scorer_prefers_forest_and_falls_back_to_boosted_model(spark, models):
    def get_selected_model_name():
        scored_df = score_with_first_deployed(make_messages_df(spark, [{}]), models)
        return scored_df.first().model_name

    models.deploy(make_stump_model("other"))
    with pytest.raises(FileNotFoundError, match="train and save one"):
        get_selected_model_name()
    for name in ("boosted", "forest"):
        models.deploy(make_stump_model(name))
        assert get_selected_model_name() == name
