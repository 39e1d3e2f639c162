"""Tests for model quality and drift metrics."""

import numpy as np
import pytest

from cardsieve.operators import metrics
from cardsieve.operators.drift import FeatureBaseline
from cardsieve.operators.frames import create_local_frame
from tests import brute_force
from tests.compare import collect_rows, collect_values

SCORED_SCHEMA = "key int, is_fraud int, fraud_prob double"


@pytest.fixture(scope="module")
def groups():
    """Return (labels, scores) pairs with many ties, constant scores, and differences far below bin width."""
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 600)
    scores = (0.3 * labels + 0.7 * rng.random(600)).round(2)
    return [
        (labels, scores),
        (labels, np.full(600, 0.5)),
        (labels, 0.3 + scores * 1e-9),
    ]


@pytest.fixture
def scored(spark, groups):
    rows = [(key, *row) for key, group in enumerate(groups) for row in zip(*group)]
    return create_local_frame(
        spark, [*rows, (0, None, 1.0), (3, 1, 0.2)], SCORED_SCHEMA
    )


def test_auc_equals_fraction_of_concordant_pairs(many_tasks, scored, groups):
    counts_df = scored.selectExpr(
        "*", "is_fraud AS frauds", "1 - is_fraud AS non_frauds"
    )
    expected = pytest.approx([*(brute_force.auc(*group) for group in groups), None])
    for auc_fn in (metrics.exact_auc, metrics.histogram_auc):
        assert (
            collect_values(auc_fn(counts_df, "fraud_prob", ["key"]), "auc", "key")
            == expected
        )


def test_binned_auc_stays_within_tolerance_with_coarse_bins(scored, groups):
    actual = [
        row[3] for row in collect_rows(metrics.binned_auc(scored, "fraud_prob", "key"))
    ]
    expected = [*(brute_force.auc(*group) for group in groups), None]
    assert actual == pytest.approx(expected, abs=0.005)


def test_score_equal_to_threshold_is_flagged(scored, groups):
    labels, scores = groups[0]
    sweep_df = metrics.sweep_thresholds(scored.filter("key = 0"))
    assert collect_rows(sweep_df, "threshold_pct", "tp", "fp") == [
        (pct, *((scores[labels == label] >= pct / 100).sum() for label in (1, 0)))
        for pct in range(101)
    ]


def test_class_report_without_frauds_uses_zero_for_undefined_metrics(spark):
    confusion_df = create_local_frame(
        spark, [(0, 0, 0, 8)], "tp bigint, fp bigint, fn bigint, tn bigint"
    )
    report = collect_rows(metrics.class_report(confusion_df))
    assert report == [
        ("0", 1, 1, 1, 8),
        ("1", 0, 0, 0, 0),
        ("accuracy", None, None, 1, 8),
        ("macro avg", 0.5, 0.5, 0.5, 8),
        ("weighted avg", 1, 1, 1, 8),
    ]
    assert metrics.format_report(report).splitlines()[3].split() == [
        "accuracy",
        "1.0000",
        "8",
    ]


def test_psi_increases_only_for_shifted_feature(spark):
    history_df = spark.range(100).selectExpr(
        *(f"double(id) AS v{n}" for n in (1, 2, 3))
    )
    live_df = history_df.selectExpr("v1", "v2 + 100 AS v2", "double('nan') AS v3")
    drift_df = FeatureBaseline.fit(history_df, ["V1", "V2", "V3"]).compare(live_df)
    expected_psi = 9 * (0.0001 - 0.1) * np.log(0.001) + 0.9 * np.log(10)
    assert collect_rows(drift_df) == [
        ("V1", 100, 100, 0.0),
        ("V2", 100, 100, pytest.approx(expected_psi)),
        ("V3", 100, 0, None),
    ]
