from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from cardsieve.models.booster import BoosterSettings, fit_booster
from cardsieve.models.scoring import with_scores
from cardsieve.operators.splitting import TRAIN_VALID_TEST_FRACTIONS, stratified_split
from cardsieve.schema import PREDICTOR_COLUMNS
from tests import brute_force
from tests.builders import make_synthetic_history

FAST_BOOSTER_SETTINGS = BoosterSettings(max_rounds=60, patience=10)


@pytest.fixture(scope="module")
def three_way(spark):
    return stratified_split(
        make_synthetic_history(spark, 3000).coalesce(2), TRAIN_VALID_TEST_FRACTIONS
    )


@pytest.fixture(scope="module")
def boosted(three_way):
    return fit_booster(three_way, settings=FAST_BOOSTER_SETTINGS)


def test_early_stopping_triggers_patience_rounds_after_best_round(boosted):
    auc_by_round = {
        n: auc
        for n, auc in sorted(boosted.valid_auc.items())
        if n <= boosted.stop_round
    }
    assert list(auc_by_round) == list(range(1, boosted.stop_round + 1))
    assert (
        boosted.best_round
        == max(auc_by_round, key=auc_by_round.get)
        == len(boosted.model.trees)
    )
    assert boosted.stop_round == min(60, boosted.best_round + 10)


def test_reported_auc_matches_returned_model(three_way, boosted):
    scored_pdf = with_scores(three_way, score=boosted.model).toPandas()
    auc_by_split = {
        name: brute_force.auc(pdf.is_fraud, pdf.score)
        for name, pdf in scored_pdf.groupby("split")
    }
    assert auc_by_split["valid"] == pytest.approx(
        boosted.valid_auc[boosted.best_round], abs=1e-12
    )
    assert auc_by_split["test"] > 0.95


def test_first_trees_match_exhaustive_split_search(three_way):
    settings = BoosterSettings(max_rounds=4, learning_rate=0.3)
    result = fit_booster(three_way, settings=settings)
    train_pdf = (
        three_way.where("split = 'train'")
        .withColumn("margin", result.model.margin())
        .toPandas()
    )
    columns = (
        train_pdf[name].to_numpy()
        for name in ("row_id", list(PREDICTOR_COLUMNS), "is_fraud")
    )
    expected_margins = list(brute_force.boosted_margins(*columns, settings))
    assert result.best_round >= 3
    np.testing.assert_allclose(
        train_pdf.margin, expected_margins[result.best_round - 1], atol=2e-4
    )


def test_rows_and_features_are_subsampled_independently_per_round():
    settings = BoosterSettings()
    row_ids = np.arange(100_000)
    first_mask, second_mask = (
        settings.drawn_rows(row_ids, round_no) for round_no in (1, 2)
    )
    feature_subsets = {
        tuple(settings.drawn_features(32, round_no)) for round_no in range(1, 11)
    }
    assert [first_mask.mean(), (first_mask & second_mask).mean()] == pytest.approx(
        [0.8, 0.64], abs=0.005
    )
    assert (settings.drawn_rows(row_ids[::-7], 1) == first_mask[::-7]).all()
    assert [len(subset) for subset in feature_subsets] == [29] * 10


def test_boosting_ignores_test_split_labels(three_way, boosted):
    flipped_labels_df = three_way.selectExpr(
        "* EXCEPT (is_fraud)", "IF(split = 'test', 1 - is_fraud, is_fraud) AS is_fraud"
    )
    assert fit_booster(flipped_labels_df, settings=FAST_BOOSTER_SETTINGS) == boosted


def test_boosting_is_independent_of_partitioning(three_way):
    fit = partial(fit_booster, settings=BoosterSettings(max_rounds=3))
    assert fit(three_way.repartition(65, "row_id")) == fit(three_way)


def test_aggregates_collected_to_driver_do_not_grow_with_partition_count(
    three_way, fetched
):
    def measure_collected_size(num_partitions):
        fetched.clear()
        fit_booster(
            three_way.repartition(num_partitions, "row_id"),
            settings=BoosterSettings(max_rounds=2),
        )
        return sum(fetched)

    assert 0 < measure_collected_size(8) < 1.01 * measure_collected_size(1)


def test_boosting_without_fraud_rows_selects_first_round(three_way):
    result = fit_booster(
        three_way.where("is_fraud = 0"),
        settings=replace(FAST_BOOSTER_SETTINGS, patience=5),
    )
    assert (result.best_round, result.stop_round, result.valid_auc[1]) == (1, 6, None)
