import math
import uuid
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit, unix_micros

from cardsieve.functions import decisions, features, identity, numbers, times
from cardsieve.functions.columns import double_array
from cardsieve.functions.times import timestamp_ntz_literal
from cardsieve.schema import to_column_name

MISSING_VALUES = [None, math.nan, math.inf, -math.inf]


def double(value):
    return lit(value).cast("double")


@pytest.fixture
def evaluate(spark):
    return lambda expressions: list(spark.range(1).select(*expressions).first())


def test_array_literals_preserve_full_precision(evaluate):
    values = [0.1, -1 / 3, 5e-324, 1.7976931348623157e308, -math.inf]
    assert evaluate([double_array(values)]) == [values]


def test_keys_that_differ_in_case_get_different_columns():
    assert (
        len({to_column_name(name).lower() for name in ("V5", "v5", "a.b", "A.b")}) == 4
    )


def test_non_finite_values_become_null(evaluate):
    assert evaluate(numbers.finite(double(x)) for x in [*MISSING_VALUES, -2.0]) == [
        None
    ] * 4 + [-2.0]


def test_only_zero_and_one_are_valid_labels(evaluate):
    labels = evaluate(
        numbers.label(double(x)) for x in (0.0, 1.0, 0.5, -1.0, *MISSING_VALUES)
    )
    assert labels == [0, 1] + [None] * 6


def test_thresholds_are_inclusive(evaluate):
    scores = [
        double(x) for x in (math.nextafter(0.5, 0), 0.5, math.nextafter(0.8, 0), 0.8)
    ]
    assert evaluate(map(decisions.flagged, scores)) == [0, 1, 1, 1]
    assert evaluate(map(decisions.risk_level, scores)) == [
        "LOW",
        "MEDIUM",
        "MEDIUM",
        "HIGH",
    ]


def test_log_amount_is_null_for_non_positive_or_missing_amounts(evaluate):
    log_amounts = evaluate(
        features.log_amount(double(x)) for x in (math.e, 0.0, -3.0, *MISSING_VALUES)
    )
    assert log_amounts == [1.0] + [None] * 6


def test_outlier_score_is_scaled_distance_outside_iqr(evaluate):
    amounts = [double(x) for x in (-10.0, 15.0, 25.0, math.nan)]
    assert evaluate(features.outlier_score(x, 10.0, 20.0) for x in amounts) == [
        2,
        0,
        0.5,
        None,
    ]
    assert evaluate(features.outlier_score(x, 10.0, 10.0) for x in amounts) == [
        0,
        0,
        0,
        None,
    ]
    assert (
        evaluate(features.outlier_score(x, None, None) for x in amounts) == [None] * 4
    )


def test_calendar_features_roll_over_at_midnight_utc(evaluate):
    timestamps = [
        timestamp_ntz_literal(datetime(2025, 5, 11, 23, 59, 59)),
        timestamp_ntz_literal(datetime(2025, 5, 12)),
    ]
    assert evaluate(map(features.day_of_week, timestamps)) == [6, 0]
    assert evaluate(map(features.is_weekend, timestamps)) == [1, 0]
    assert evaluate(map(times.week_start, timestamps)) == [
        date(2025, 5, 5),
        date(2025, 5, 12),
    ]


def test_time_arithmetic_ignores_daylight_saving(evaluate):
    start = timestamp_ntz_literal(datetime(2025, 3, 9, 1))
    end = timestamp_ntz_literal(datetime(2025, 3, 9, 4, 0, 0, 250))
    instant = times.ntz_to_timestamp(end)
    assert evaluate(
        [
            times.millis_between(start, end),
            unix_micros(instant),
            times.timestamp_to_ntz(instant),
        ]
    ) == [10_800_000.25, 1_741_492_800_000_250, datetime(2025, 3, 9, 4, 0, 0, 250)]


def test_derived_ids_are_unique_deterministic_uuids(spark):
    def derive_ids(num_partitions):
        ids_df = spark.range(500, numPartitions=num_partitions).select(
            identity.derived_uuid("raw", "id")
        )
        return [row[0] for row in ids_df.collect()]

    ids = derive_ids(1)
    assert ids == derive_ids(7) == [str(uuid.UUID(text)) for text in ids]
    assert len(set(ids)) == 500
