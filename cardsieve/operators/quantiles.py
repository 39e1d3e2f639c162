"""Exact column quantiles without a global sort or collecting all values into one task.

Spark's exact ``percentile`` keeps every distinct value in one buffer. This module instead uses a
histogram of per-bucket count, min and max to locate the bucket containing a target rank, then
refines only that bucket with a finer histogram. Each pass is a map-side aggregation that shuffles
a few thousand rows per column and task. The input is scanned at most twice.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, floor, lit, percentile_approx

from cardsieve.functions.columns import ColumnOrName, double_array
from cardsieve.functions.numbers import is_finite
from cardsieve.operators.frames import create_local_frame, melt
from cardsieve.workspace import checkpoint

NUM_BUCKETS = 4096
SKETCH_ACCURACY = 10_000

# The value range is unknown on the first pass, so it uses log-scale buckets. The full double range
# spans about 91,000 buckets; typical columns use a few hundred. Zero, often the most common value,
# gets its own bucket.
_COARSE_BUCKET_EXPR = "int(signum(value)) * ceil(ln(1 + abs(double(value))) * 64)"

# Limits the result size of each refinement pass, regardless of how many ranks are requested.
_BUCKETS_PER_PASS = 1 << 17
_SMALL_SEARCH_COUNT = 4


@dataclass
class OrderStatistics:
    """A column's value count and selected values, keyed by 1-based rank."""

    count: int = 0
    values: dict[int, float] = field(default_factory=dict)

    def quantile(self, probability: float) -> float | None:
        """Linearly interpolate a quantile. Requires the ranks from ``get_quantile_ranks``."""
        if not self.count:
            return None
        position = probability * (self.count - 1)
        low = self.values[math.floor(position) + 1]
        high = self.values[math.ceil(position) + 1]
        weight = position % 1
        return low if low == high else low * (1 - weight) + high * weight


class _Bucket(NamedTuple):
    low: float
    high: float
    rows: int


class _RankSearch(NamedTuple):
    """Target ranks within one bucket of a column; ``below`` counts the values in lower buckets."""

    slot: int
    below: int
    ranks: list[int]
    bucket: _Bucket | None = None


def get_quantile_ranks(count: int, probabilities: Iterable[float]) -> set[int]:
    return {
        round_fn(probability * (count - 1)) + 1
        for probability in probabilities
        for round_fn in (math.floor, math.ceil)
    }


def compute_order_statistics(
    df: DataFrame,
    columns: Sequence[ColumnOrName],
    get_ranks: Callable[[int], Iterable[int]],
    buckets: int = NUM_BUCKETS,
) -> list[OrderStatistics]:
    """Find each column's values at the ranks that ``get_ranks`` returns for its value count.

    The columns must be all bigint or all double. Null, NaN and infinite values are ignored.
    """
    values_df = melt(df, columns).filter(is_finite(col("value").cast("double")))
    values_df = values_df.withColumn("copies", lit(1))
    histograms = _compute_histograms(values_df, "slot", expr(_COARSE_BUCKET_EXPR))
    column_stats = [
        OrderStatistics(sum(b.rows for b in histograms[slot]))
        for slot in range(len(columns))
    ]
    searches = [
        _RankSearch(slot, 0, sorted(get_ranks(stats.count)) if stats.count else [])
        for slot, stats in enumerate(column_stats)
    ]
    while True:
        searches = [
            narrowed_search
            for search_id, search in enumerate(searches)
            for narrowed_search in _narrow_search(
                search, histograms[search_id], column_stats[search.slot]
            )
        ]
        if not searches:
            return column_stats
        buckets_per_search = max(2, min(buckets, _BUCKETS_PER_PASS // len(searches)))
        values_df, histograms = _refine_histograms(
            values_df, searches, buckets_per_search
        )


def compute_exact_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float]
) -> list[float | None]:
    """Return a column's linearly interpolated quantiles; each is None if it has no values."""
    [stats] = compute_order_statistics(
        df, [column], lambda n: get_quantile_ranks(n, probabilities)
    )
    return [stats.quantile(probability) for probability in probabilities]


def approx_quantiles(
    column: ColumnOrName,
    probabilities: Iterable[float],
    accuracy: int = SKETCH_ACCURACY,
) -> Column:
    """Return a single-pass approximate quantile aggregate with rank error ``1 / accuracy``."""
    return percentile_approx(column, double_array(probabilities), accuracy)


def _compute_histograms(
    values_df: DataFrame, group_col: str, *bucket_exprs: Column
) -> dict[int, list[_Bucket]]:
    """Return each group's buckets in ascending order. ``bucket_exprs`` must be order-preserving."""
    buckets_df = values_df.groupBy(group_col, *bucket_exprs).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum("copies").alias("rows"),
    )
    histograms = defaultdict(list)
    columns = (
        buckets_df.select(group_col, "low", "high", "rows")
        .toArrow()
        .to_pydict()
        .values()
    )
    for group_id, *bucket_stats in sorted(zip(*columns)):
        histograms[group_id].append(_Bucket(*bucket_stats))
    return histograms


def _narrow_search(
    search: _RankSearch, histogram: list[_Bucket], stats: OrderStatistics
) -> list[_RankSearch]:
    """Store the ranks the histogram resolves in ``stats``, and return searches for the rest."""
    offsets = list(
        accumulate((bucket.rows for bucket in histogram), initial=search.below)
    )
    unresolved_ranks = defaultdict(list)
    for rank in search.ranks:
        index = bisect_left(offsets, rank) - 1
        bucket = histogram[index]
        if bucket.low == bucket.high or rank == offsets[index] + 1:
            stats.values[rank] = bucket.low
        elif rank == offsets[index + 1]:
            stats.values[rank] = bucket.high
        else:
            unresolved_ranks[index].append(rank)
    return [
        _RankSearch(search.slot, offsets[index], ranks, histogram[index])
        for index, ranks in unresolved_ranks.items()
    ]


def _refine_histograms(
    values_df: DataFrame, searches: list[_RankSearch], buckets: int
) -> tuple[DataFrame, dict[int, list[_Bucket]]]:
    """Return the values needed for the next pass and a finer histogram for each search.

    A bucket with more than ``buckets`` rows is split into equal-width buckets; a smaller one is
    split into one bucket per distinct value.
    """
    rows = []
    for search_id, (slot, _, _, (low, high, count)) in enumerate(searches):
        half_width = high / 2 - low / 2 if count > buckets else 0.0
        rows.append((search_id, slot, low, high, half_width))
    value_type = values_df.schema["value"].dataType.simpleString()
    ranges_df = create_local_frame(
        values_df.sparkSession,
        rows,
        f"search int, slot int, lowest {value_type}, highest {value_type}, half_width double",
    )

    # Each search lies within one coarse bucket. With many searches, join on it to limit fan-out.
    has_many_searches = len(searches) > _SMALL_SEARCH_COUNT * len(
        {search.slot for search in searches}
    )
    coarse_key = expr(_COARSE_BUCKET_EXPR if has_many_searches else "0").alias("coarse")
    lookup_df = broadcast(
        ranges_df.withColumn("value", col("lowest")).select(
            *ranges_df.columns, coarse_key
        )
    )

    def join_search_ranges(df: DataFrame) -> DataFrame:
        joined_df = df.select("*", coarse_key).join(lookup_df, ["slot", "coarse"])
        return joined_df.filter("value BETWEEN lowest AND highest")

    if any(search.bucket.rows > buckets for search in searches):
        # More passes may follow, so checkpoint only in-range values, with duplicates aggregated.
        value_counts_df = (
            join_search_ranges(values_df)
            .groupBy("slot", "value")
            .agg(F.sum("copies").alias("copies"))
        )
        values_df = checkpoint(value_counts_df)
    # Halve before subtracting to avoid overflow on very large values.
    sub_bucket = floor(expr("try_divide(value / 2 - lowest / 2, half_width)") * buckets)
    exact_value = expr("IF(half_width = 0, value, NULL)")
    return values_df, _compute_histograms(
        join_search_ranges(values_df), "search", sub_bucket, exact_value
    )
