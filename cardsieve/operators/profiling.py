"""Per-feature data profiling using map-side aggregation."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    covar_pop,
    expr,
    isnan,
    row_number,
    stddev_pop,
    try_divide,
    when,
)

from cardsieve.functions.columns import double_array
from cardsieve.functions.numbers import finite, is_finite
from cardsieve.operators.frames import melt, with_slot_names
from cardsieve.schema import PREDICTORS, to_column_names


def profile_missing_values(
    df: DataFrame, feature_names: Sequence[str] = PREDICTORS
) -> DataFrame:
    """Count each feature's null, NaN, infinite and finite values, with the finite min and max."""
    value = col("value")
    count_conditions = {
        "null_count": value.isNull(),
        "nan_count": isnan(value),
        "pos_inf_count": value == math.inf,
        "neg_inf_count": value == -math.inf,
        "finite_count": is_finite(value),
    }
    stats_df = (
        melt(df, to_column_names(feature_names))
        .groupBy("slot")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            F.min(finite(value)).alias("min_value"),
            F.max(finite(value)).alias("max_value"),
        )
    )
    return (
        with_slot_names(stats_df, feature_names)
        .drop("slot")
        .fillna(0, list(count_conditions))
    )


def compute_approx_medians(
    df: DataFrame, feature_names: Sequence[str] = PREDICTORS
) -> DataFrame:
    """Return the exact count and approximate median of each feature's finite values.

    The rank error is about 0.02%. At this data volume a KLL sketch takes half the time of
    ``percentile_approx``.
    """
    median = expr(
        "kll_sketch_get_quantile_double(kll_sketch_agg_double(value, 16384), 0.5D)"
    )
    stats_df = (
        melt(df, to_column_names(feature_names))
        .filter(is_finite("value"))
        .groupBy("slot")
        .agg(count("*").alias("value_count"), median.alias("median_value"))
    )
    return (
        with_slot_names(stats_df, feature_names).drop("slot").fillna(0, ["value_count"])
    )


def rank_by_correlation(
    labelled_df: DataFrame, feature_names: Sequence[str] = PREDICTORS
) -> DataFrame:
    """Rank features by their absolute Pearson correlation with ``is_fraud``.

    Differences beyond nine decimal places are treated as rounding noise; ties keep feature order.
    """
    values_df = melt(
        labelled_df, to_column_names(feature_names), keep=["is_fraud"]
    ).filter(is_finite("value"))
    # Scaling by a power of two near the largest magnitude is exact and stops squares overflowing.
    max_abs_by_slot = dict(
        values_df.groupBy("slot").agg(F.max(F.abs("value"))).collect()
    )
    scales = double_array(
        2.0 ** (math.frexp(max_abs_by_slot.get(slot, 1.0))[1] - 1)
        for slot in range(len(feature_names))
    )
    has_variance = (F.min("value") < F.max("value")) & (
        F.min("is_fraud") < F.max("is_fraud")
    )
    stddev_product = stddev_pop("value") * stddev_pop("is_fraud")
    pearson = finite(try_divide(covar_pop("value", "is_fraud"), stddev_product))
    stats_df = (
        values_df.withColumn("value", col("value") / scales[col("slot")])
        .groupBy("slot")
        .agg(
            count("*").alias("value_count"),
            when(has_variance, pearson).alias("correlation"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per feature.
    rank_window = Window.orderBy(
        F.round(F.abs("correlation"), 9).desc_nulls_last(), "slot"
    )
    return (
        with_slot_names(stats_df, feature_names)
        .fillna(0, ["value_count"])
        .withColumn("feature_rank", row_number().over(rank_window))
        .drop("slot")
    )
