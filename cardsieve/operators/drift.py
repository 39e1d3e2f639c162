"""Drift between a baseline and live traffic, as the population stability index over ten bins."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    greatest,
    lit,
    ln,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from cardsieve.functions.columns import (
    ColumnOrName,
    as_column,
    count_true,
    double_array,
)
from cardsieve.functions.numbers import is_finite
from cardsieve.operators.frames import create_local_frame, melt
from cardsieve.operators.quantiles import compute_order_statistics
from cardsieve.schema import PREDICTORS, to_column_names

BINS = 10

# Keeps the logarithm finite for an empty bin.
_MIN_BIN_FRACTION = 0.0001


def bin_sizes(bin_no: ColumnOrName, weight: Column | int = 1) -> Column:
    """Return an aggregate expression for the array of ten bin counts."""
    bin_no = as_column(bin_no)
    return array(*(zeroifnull(F.sum(when(bin_no == i, weight))) for i in range(BINS)))


def population_stability_index(live: ColumnOrName, baseline: ColumnOrName) -> Column:
    """Compute the PSI from two arrays of bin counts; null if either has no observations."""

    def to_fractions(counts: ColumnOrName) -> Column:
        total = _total(counts)
        clipped = transform(
            counts, lambda n: greatest(n / total, lit(_MIN_BIN_FRACTION))
        )
        return when(total > 0, clipped)

    return _total(
        zip_with(
            to_fractions(live), to_fractions(baseline), lambda a, b: (a - b) * ln(a / b)
        )
    )


def probability_bin(probability: ColumnOrName) -> Column:
    """Return the probability's bin index. Bins are 0.1 wide and include their lower edge."""
    probability = as_column(probability)
    return count_true(probability >= edge / BINS for edge in range(1, BINS))


@dataclass(frozen=True)
class FeatureBaseline:
    """Exact decile edges and bin counts for each feature of a baseline dataset."""

    names: Sequence[str]
    edges: list[list[float | None]]
    sizes: list[list[int]]

    @classmethod
    def fit(cls, df: DataFrame, names: Sequence[str] = PREDICTORS) -> "FeatureBaseline":
        def decile_ranks(count: int) -> list[int]:
            return [(decile * count + BINS - 1) // BINS for decile in range(1, BINS)]

        column_stats = compute_order_statistics(
            df, to_column_names(names), decile_ranks
        )
        edges = [
            [stats.values.get(r) for r in decile_ranks(stats.count)]
            for stats in column_stats
        ]
        return cls(names, edges, cls(names, edges, []).sizes_in(df))

    def sizes_in(self, df: DataFrame) -> list[list[int]]:
        """Return the bin counts of each feature in ``df``."""
        counts_by_slot = dict(_count_by_bin(df, self.names, self.edges, ()).collect())
        return [counts_by_slot.get(slot, [0] * BINS) for slot in range(len(self.names))]

    def compare(self, live: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Compute ``baseline_count``, ``live_count`` and ``psi`` per group and feature."""
        baseline_df = create_local_frame(
            live.sparkSession,
            zip(range(len(self.names)), self.names, self.sizes),
            "slot int, feature_name string, baseline array<bigint>",
        )
        return (
            _count_by_bin(live, self.names, self.edges, by)
            .join(broadcast(baseline_df), "slot")
            .select(
                *by,
                "feature_name",
                _total("baseline").cast("bigint").alias("baseline_count"),
                _total("sizes").cast("bigint").alias("live_count"),
                population_stability_index("sizes", "baseline").alias("psi"),
            )
        )


def _count_by_bin(
    df: DataFrame,
    names: Sequence[str],
    edges: list[list[float | None]],
    by: Sequence[str],
) -> DataFrame:
    """Compute bin counts per group and slot. A value's bin is the number of edges below it."""
    slot, value = col("slot"), col("value")
    edges_below = count_true(
        double_array(nth_edges)[slot] < value for nth_edges in zip(*edges)
    )
    return (
        melt(df, to_column_names(names), keep=by)
        .groupBy(*by, slot, when(is_finite(value), edges_below).alias("bin_no"))
        .count()
        .groupBy(*by, slot)
        .agg(bin_sizes("bin_no", col("count")).alias("sizes"))
    )


def _total(values: ColumnOrName) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
