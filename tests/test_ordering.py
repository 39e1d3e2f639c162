"""Tests for exact quantiles, row numbers and running totals, which must not depend on partitioning."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsieve.operators.frames import create_local_frame
from cardsieve.operators.quantiles import (
    compute_exact_quantiles,
    compute_order_statistics,
)
from cardsieve.operators.ranking import (
    compute_grouped_quantiles,
    add_row_numbers,
    add_running_totals,
)
from tests.compare import collect_rows

pytestmark = pytest.mark.usefixtures("many_tasks")


def some_ranks(count):
    return {1, count // 3 + 1, count // 2 + 1, count}


def test_order_statistics_handle_edge_case_distributions(spark):
    rng = np.random.default_rng(0)
    columns = {
        "normal": rng.normal(size=3000),
        "hot_value": np.where(rng.random(3000) < 0.4, 0.25, rng.random(3000)),
        "crowded": 1e9 + rng.integers(0, 2000, 3000) * 2.0**-23,
        "wide": rng.normal(size=3000) * 10.0 ** rng.integers(-30, 300, 3000),
        "constant": np.full(3000, -7.0),
    }
    df = spark.createDataFrame(pa.table(columns))
    actual = compute_order_statistics(df, list(columns), some_ranks, buckets=64)
    for stats, values in zip(actual, columns.values()):
        assert stats.values == {
            rank: np.sort(values)[rank - 1] for rank in some_ranks(3000)
        }


def test_order_statistics_handle_integers_beyond_double_precision(spark):
    df = spark.range(2**62, 2**62 + 300)
    [stats] = compute_order_statistics(df, ["id"], some_ranks, buckets=8)
    assert stats.values == {rank: 2**62 + rank - 1 for rank in some_ranks(300)}


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=5, max_size=40)
)
def test_order_statistics_handle_arbitrary_finite_floats(spark, values):
    df = create_local_frame(spark, [[value] for value in values], "x double")
    [stats] = compute_order_statistics(df, ["x"], some_ranks)
    assert stats.values == {
        rank: sorted(values)[rank - 1] for rank in some_ranks(len(values))
    }


def test_quantiles_interpolate_and_ignore_nulls(spark):
    df = create_local_frame(spark, [[1.0], [2.0], [10.0], [20.0], [None]], "x double")
    assert compute_exact_quantiles(df, "x", [0.25, 0.5, 1]) == [1.75, 6.0, 20.0]
    assert compute_exact_quantiles(df.filter("x IS NULL"), "x", [0.5]) == [None]


def test_rows_are_numbered_without_gaps(spark):
    df = spark.range(1000).selectExpr("id * 7 % 1000 AS key")
    assert collect_rows(add_row_numbers(df, ["key"], "seq")) == [
        (n, n + 1) for n in range(1000)
    ]


def test_running_totals_handle_groups_spanning_partitions(spark):
    groups = {"hot": range(600), None: range(300), "single": range(5, 6)}
    rows = [(group, n, n) for group, numbers in groups.items() for n in numbers]
    df = create_local_frame(spark, rows, "key string, place bigint, size bigint")
    assert set(collect_rows(add_running_totals(df, ["key"], "place", ["size"]))) == {
        (group, n, n, running_total, sum(numbers))
        for group, numbers in groups.items()
        for n, running_total in zip(numbers, accumulate(numbers))
    }


def test_quantiles_per_group(spark):
    values = np.random.default_rng(0).integers(0, 200, 700).astype(float)
    rows = [
        *(("hot", value) for value in values),
        ("hot", None),
        ("none", None),
        ("one", 3.0),
    ]
    df = create_local_frame(spark, rows, "key string, x double")
    hot_key_row, *other_rows = collect_rows(
        compute_grouped_quantiles(df, ["key"], "x", {"p50": 0.5, "p99": 0.99})
    )
    assert hot_key_row[1:] == pytest.approx((700, 1, *np.quantile(values, [0.5, 0.99])))
    assert other_rows == [("none", 0, 1, None, None), ("one", 1, 0, 3.0, 3.0)]
