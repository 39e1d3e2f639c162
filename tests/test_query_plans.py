"""Tests for physical plan properties that determine job performance at scale."""

import pytest

from cardsieve.plans import evaluation, features, monitoring, scoring, stores


@pytest.fixture
def plan_of(spark, tiny_data, capsys):
    def explain(job):
        job(spark, tiny_data).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job", [scoring.score_ensemble_mean, evaluation.shadow_agreement]
)
def test_two_models_share_one_json_parse_and_one_arrow_eval(plan_of, job):
    plan = plan_of(job)
    assert (
        plan.count("from_json(StructField(_unparsed")
        == plan.count("ArrowEvalPython")
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [scoring.score_ensemble_mean, features.standard_scale, features.split_three_way],
)
def test_scoring_scaling_and_splitting_do_not_shuffle(plan_of, job):
    assert "Exchange" not in plan_of(job)


def test_linear_model_uses_no_python_udf(plan_of):
    assert "Python" not in plan_of(scoring.score_logistic)


def test_split_pushes_down_label_filter_and_prunes_columns(plan_of):
    plan = plan_of(features.split_stratified)
    assert "PushedFilters: [In(is_fraud, [0,1])]" in plan
    assert "ReadSchema: struct<row_id:bigint,is_fraud:int>" in plan


@pytest.mark.parametrize("job", [monitoring.consumer_lag, stores.store_reconcile])
def test_offset_ranges_use_equi_join(plan_of, job):
    plan = plan_of(job)
    assert "NestedLoop" not in plan and "Cartesian" not in plan
