"""Tests for splitting, imputation, standardisation, class weighting and oversampling."""

import math

import numpy as np
import pytest

from cardsieve.operators.balancing import (
    ClassCounts,
    oversample,
    synthesise_minority_rows,
)
from cardsieve.operators.frames import create_local_frame
from cardsieve.operators.preprocessing import Preprocessor
from cardsieve.operators.profiling import rank_by_correlation
from cardsieve.operators.splitting import TRAIN_VALID_TEST_FRACTIONS, stratified_split
from tests import brute_force
from tests.compare import collect_rows, collect_values

FEATURE_SCHEMA = "v1 double, v2 double, v3 double"
FEATURE_NAMES = ["V1", "V2", "V3"]


def labelled(spark, num_rows, num_frauds):
    return spark.range(num_rows).selectExpr(
        "id AS row_id",
        f"int(id < {num_frauds}) AS is_fraud",
        "sin(id) AS v1",
        "cos(id * id) AS v2",
    )


@pytest.mark.parametrize(
    ("frauds", "expected"),
    [
        (0, [(0, "test", 20), (0, "train", 64), (0, "valid", 16)]),
        (99, [(0, "test", 1), (1, "test", 20), (1, "train", 63), (1, "valid", 16)]),
    ],
)
def test_stratified_split_rounds_up_per_class_counts(spark, frauds, expected):
    split_df = stratified_split(
        labelled(spark, 100, frauds), TRAIN_VALID_TEST_FRACTIONS
    )
    assert collect_rows(split_df.groupBy("is_fraud", "split").count()) == expected


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = labelled(spark, 4000, 0)
    baseline_ids, repartitioned_ids, reseeded_ids = (
        collect_values(split_df.where("split = 'test'"), "row_id")
        for split_df in (
            stratified_split(df),
            stratified_split(df.repartition(5)),
            stratified_split(df, seed=7),
        )
    )
    assert baseline_ids == repartitioned_ids != reseeded_ids
    assert sum(row_id < 2000 for row_id in baseline_ids) == pytest.approx(600, abs=60)


def test_imputation_uses_exact_median_or_zero(spark):
    values = [1.0, 2.0, 10.0, 20.0, None, math.nan, math.inf]
    df = create_local_frame(
        spark, [(value, None, 0.1) for value in values], FEATURE_SCHEMA
    )
    assert collect_rows(Preprocessor.fit(df, FEATURE_NAMES).apply(df)) == [
        (value, 0.0, 0.1) for value in (1, 2, 6, 6, 6, 10, 20)
    ]


def test_standardisation_handles_extreme_and_constant_features(spark):
    df = create_local_frame(
        spark, [(1.0, -1e300, 0.1), (3.0, 1e300, 0.1)] * 3, FEATURE_SCHEMA
    )
    preprocessor = Preprocessor.fit(df, FEATURE_NAMES, standardise=True)
    assert collect_rows(preprocessor.apply(df).distinct()) == [(-1, -1, 0), (1, 1, 0)]
    assert Preprocessor.from_frame(preprocessor.to_frame(spark)) == preprocessor


def test_standardisation_does_not_overflow(spark):
    df = create_local_frame(spark, [[1.7e308]] * 3 + [[-1.7e308]], "v1 double")
    scaled_df = Preprocessor.fit(df, ["V1"], standardise=True).apply(df)
    assert collect_values(scaled_df, "v1") == pytest.approx([-(3**0.5), *[3**-0.5] * 3])


def test_correlation_handles_extreme_magnitudes(spark):
    rows = [(1e200, 1e-200, 1.0, 1), (1.0, 0.0, 0.0, 1), (2.0, 0.0, 0.0, 0)]
    ranked_df = rank_by_correlation(
        create_local_frame(spark, rows, f"{FEATURE_SCHEMA}, is_fraud int"),
        FEATURE_NAMES,
    )
    assert collect_values(ranked_df, "correlation") == pytest.approx([0.5] * 3)


def test_features_with_undefined_correlation_rank_last(spark):
    rows = [(0.1, 1.0, 3.0, 0), (0.1, 2.0, 2.0, 0), (0.1, math.nan, 1.0, 1)]
    ranked_df = rank_by_correlation(
        create_local_frame(spark, rows, f"{FEATURE_SCHEMA}, is_fraud int"),
        FEATURE_NAMES,
    )
    assert collect_rows(ranked_df) == [
        ("V1", 3, None, 2),
        ("V2", 2, None, 3),
        ("V3", 3, pytest.approx(-math.sqrt(0.75)), 1),
    ]


def test_class_weights():
    assert ClassCounts(90, 10).balanced_weights() == (100 / 180, 5.0)
    assert ClassCounts(90, 10).boost_weights() == (1.0, 9.0)
    assert ClassCounts(90, 0).balanced_weights()[0] == 1.0


@pytest.mark.parametrize("frauds", [3, 20, 390])
def test_smote_interpolates_between_minority_neighbours(spark, frauds):
    df = labelled(spark, 400, frauds)
    counts = ClassCounts.of(df)
    synthetic_pdf = synthesise_minority_rows(df, ["v1", "v2"], counts).toPandas()
    minority_pdf = (
        df.where(f"is_fraud = {counts.minority}").toPandas().set_index("row_id")
    )
    points = minority_pdf[["v1", "v2"]]
    neighbour_pairs = {
        (points.index[base_idx], points.index[neighbour_idx])
        for base_idx, neighbour_indices in enumerate(
            brute_force.neighbours(points.to_numpy(), 5)
        )
        for neighbour_idx in neighbour_indices
    }
    sampled_pairs = set(zip(synthetic_pdf.base_id, synthetic_pdf.neighbour_id))
    assert sorted(synthetic_pdf.synthetic_no) == list(
        range(1, abs(400 - 2 * frauds) + 1)
    )
    assert set(synthetic_pdf.is_fraud) == {int(frauds < 200)}
    assert sampled_pairs <= neighbour_pairs and len(sampled_pairs) > 0.9 * len(
        neighbour_pairs
    )
    assert synthetic_pdf.gap.between(0, 1, inclusive="left").all()
    assert synthetic_pdf.gap.mean() == pytest.approx(0.5, abs=0.06)
    base, neighbour = (
        points.loc[ids].to_numpy()
        for ids in (synthetic_pdf.base_id, synthetic_pdf.neighbour_id)
    )
    interpolated = base + synthetic_pdf[["gap"]].to_numpy() * (neighbour - base)
    np.testing.assert_allclose(synthetic_pdf[["v1", "v2"]], interpolated, atol=1e-12)


def test_oversampling_does_not_depend_on_partitioning(spark):
    df = labelled(spark, 100, 12)
    counts = ClassCounts(88, 12)
    baseline_df, repartitioned_df = (
        oversample(input_df, ["v1"], counts) for input_df in (df, df.repartition(3))
    )
    assert collect_rows(baseline_df) == collect_rows(repartitioned_df)


def test_single_minority_row_is_not_oversampled(spark):
    assert oversample(labelled(spark, 10, 1), ["v1"], ClassCounts(9, 1)).count() == 10
