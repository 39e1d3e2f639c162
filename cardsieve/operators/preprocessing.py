"""Median imputation and standardisation, fitted on training data and applied to any DataFrame.

MLlib's ``Imputer`` uses an approximate median and its ``StandardScaler`` the sample standard
deviation; the models here require exact medians and the population standard deviation.
"""

import math
import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, stddev_pop

from cardsieve.functions.columns import double_array
from cardsieve.functions.numbers import filled
from cardsieve.operators.frames import create_local_frame, melt
from cardsieve.operators.quantiles import (
    OrderStatistics,
    compute_order_statistics,
    get_quantile_ranks,
)
from cardsieve.schema import PREDICTORS, to_column_name, to_column_names

STATISTICS_SCHEMA = (
    "feature_no int, feature_name string, value_count bigint, median_value double,"
    " row_count bigint, mean_value double, std_value double"
)


class FeatureStatistics(NamedTuple):
    """Fitted statistics for one feature. Moments, if fitted, are computed after imputation."""

    name: str
    value_count: int
    median: float | None
    row_count: int = 0
    mean: float | None = None
    deviation: float | None = None

    @property
    def fill(self) -> float:
        return self.median or 0.0

    @property
    def center(self) -> float:
        return self.mean or 0.0

    @property
    def spread(self) -> float:
        return self.deviation or 1.0

    def prepared(self) -> Column:
        imputed = filled(to_column_name(self.name), self.fill)
        if self.mean is None:
            return imputed
        if math.isinf(sys.float_info.max + abs(self.center)):
            # Subtracting first is more accurate, but could overflow here.
            return imputed / self.spread - self.center / self.spread
        return (imputed - self.center) / self.spread


@dataclass(frozen=True)
class Preprocessor:
    """Imputes and optionally standardises features using statistics fitted on training data."""

    features: tuple[FeatureStatistics, ...]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        feature_names: Sequence[str] = PREDICTORS,
        standardise: bool = False,
    ) -> "Preprocessor":
        """Fit each feature's median and, if ``standardise``, its moments after imputation."""
        column_stats = compute_order_statistics(
            df,
            to_column_names(feature_names),
            lambda count: get_quantile_ranks(count, [0, 0.5, 1]),
        )
        features = [
            FeatureStatistics(name, stats.count, stats.quantile(0.5))
            for name, stats in zip(feature_names, column_stats)
        ]
        return cls(
            tuple(_add_moments(df, features, column_stats) if standardise else features)
        )

    @classmethod
    def from_frame(cls, stats_df: DataFrame) -> "Preprocessor":
        """Restore a preprocessor from the output of ``to_frame``."""
        return cls(
            tuple(FeatureStatistics(*row[1:]) for row in sorted(stats_df.collect()))
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row of statistics per feature, numbered in order, for saving or reporting."""
        rows = [(index, *feature) for index, feature in enumerate(self.features)]
        return create_local_frame(spark, rows, STATISTICS_SCHEMA)

    @property
    def feature_names(self) -> list[str]:
        return [feature.name for feature in self.features]

    def without_scaling(self) -> "Preprocessor":
        return Preprocessor(
            tuple(FeatureStatistics(*feature[:3]) for feature in self.features)
        )

    @cached_property
    def columns(self) -> dict[str, Column]:
        """Preprocessing expressions by column name, with the statistics inlined as literals."""
        return {
            to_column_name(feature.name): feature.prepared()
            for feature in self.features
        }

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with their preprocessed values."""
        return df.withColumns(self.columns)


def _add_moments(
    df: DataFrame,
    features: list[FeatureStatistics],
    column_stats: list[OrderStatistics],
) -> list[FeatureStatistics]:
    # Scaling by a power of two near the largest magnitude is exact and stops squares overflowing.
    max_abs_values = [
        max(map(abs, stats.values.values()), default=1.0) for stats in column_stats
    ]
    scales = [2.0 ** (math.frexp(value)[1] - 1) for value in max_abs_values]
    fill_value = double_array(feature.fill for feature in features)[col("slot")]
    moments_df = (
        melt(df, to_column_names(feature.name for feature in features))
        .withColumn(
            "value", filled("value", fill_value) / double_array(scales)[col("slot")]
        )
        .groupBy("slot")
        .agg(
            F.count("*"),
            avg("value"),
            stddev_pop("value"),
            F.min("value") == F.max("value"),
        )
    )
    fitted = list(features)
    for slot, count, mean, stddev, is_constant in moments_df.collect():
        # Special-case constant features so rounding error cannot give them a tiny nonzero stddev.
        fitted[slot] = features[slot]._replace(
            row_count=count,
            mean=features[slot].fill if is_constant else mean * scales[slot],
            deviation=0.0 if is_constant else stddev * scales[slot],
        )
    return fitted
