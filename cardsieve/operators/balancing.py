"""Handle class imbalance with class weights or SMOTE (Chawla et al., JAIR 2002)."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from cardsieve.functions.identity import random_below, random_fraction
from cardsieve.operators.frames import create_local_frame
from cardsieve.operators.neighbours import NeighbourSearch, nearest_neighbours
from cardsieve.operators.ranking import add_row_numbers
from cardsieve.operators.splitting import SEED
from cardsieve.workspace import checkpoint

NEIGHBOURS = 5

_DRAWS_PER_TASK = 1_000_000


class ClassCounts(NamedTuple):
    """Row counts per class, indexed by label."""

    non_frauds: int
    frauds: int

    @classmethod
    def of(cls, df: DataFrame) -> "ClassCounts":
        return cls(
            *df.selectExpr("count_if(is_fraud = 0)", "count_if(is_fraud = 1)").first()
        )

    @property
    def minority(self) -> int:
        """The minority class label; fraud on a tie."""
        return int(self.frauds <= self.non_frauds)

    @property
    def shortfall(self) -> int:
        """The number of rows SMOTE adds. Interpolation requires at least two minority rows."""
        return max(self) - min(self) if min(self) >= 2 else 0

    def oversampled(self) -> "ClassCounts":
        return ClassCounts(max(self), max(self)) if self.shortfall else self

    def balanced_weights(self) -> tuple[float, float]:
        """Return class weights that give each non-empty class the same total weight."""
        num_classes = sum(1 for count in self if count)
        return tuple(
            sum(self) / (num_classes * count) if count else 1.0 for count in self
        )

    def boost_weights(self) -> tuple[float, float]:
        """Return class weights of 1 for non-fraud and the non-fraud to fraud ratio for fraud."""
        return 1.0, self.non_frauds / self.frauds if self.frauds else 1.0


def get_minority_points(
    df: DataFrame, columns: Sequence[str], counts: ClassCounts
) -> DataFrame:
    """Return the minority class rows as ``id`` (their ``row_id``) and a feature ``vector``."""
    minority_df = df.filter(col("is_fraud") == counts.minority)
    return minority_df.select(
        col("row_id").alias("id"), array(*columns).alias("vector")
    )


def synthesise_minority_rows(
    df: DataFrame,
    columns: Sequence[str],
    counts: ClassCounts,
    k: int = NEIGHBOURS,
    search: NeighbourSearch = nearest_neighbours,
    seed: int = SEED,
) -> DataFrame:
    """Generate synthetic minority rows to balance the classes, numbered by ``synthetic_no``.

    Each is interpolated at fraction ``gap`` from row ``base_id`` to ``neighbour_id``, one of its
    ``k`` nearest minority neighbours. ``df`` must have a unique ``row_id`` and no missing values.

    Sampling hashes the synthetic row number. Only those numbers are shuffled, keyed by the sampled
    segment (a base and neighbour pair); the wide feature rows are computed after the join.
    """
    spark = df.sparkSession
    if not counts.shortfall:
        meta_schema = "synthetic_no bigint, is_fraud int, base_id bigint, neighbour_id bigint, gap double"
        return create_local_frame(
            spark, [], ", ".join([meta_schema, *(f"{c} double" for c in columns)])
        )

    k = min(k, min(counts) - 1)
    points_df = add_row_numbers(
        checkpoint(get_minority_points(df, columns, counts)), ["id"], "position"
    )
    neighbours_df = points_df.selectExpr("id AS neighbour_id", "vector AS neighbour")
    segments_df = (
        search(points_df.drop("position"), k)
        .join(points_df, "id")
        .join(neighbours_df, "neighbour_id")
        .withColumn("segment", (col("position") - 1) * k + col("neighbour_rank") - 1)
    )
    num_tasks = max(
        spark.sparkContext.defaultParallelism, counts.shortfall // _DRAWS_PER_TASK
    )
    samples_df = spark.range(1, counts.shortfall + 1, numPartitions=num_tasks).select(
        col("id").alias("synthetic_no"),
        random_below(min(counts) * k, "id", "segment", seed).alias("segment"),
    )
    sampled_segments_df = samples_df.join(segments_df, "segment").withColumns(
        {
            "is_fraud": lit(counts.minority),
            "gap": random_fraction("synthetic_no", "gap", seed),
        }
    )
    interpolation_exprs = (
        f"vector[{i}] + gap * (neighbour[{i}] - vector[{i}]) AS {column}"
        for i, column in enumerate(columns)
    )
    return sampled_segments_df.selectExpr(
        "synthetic_no",
        "is_fraud",
        "id AS base_id",
        "neighbour_id",
        "gap",
        *interpolation_exprs,
    )


def oversample(
    df: DataFrame,
    columns: Sequence[str],
    counts: ClassCounts,
    search: NeighbourSearch = nearest_neighbours,
) -> DataFrame:
    """Union the original and SMOTE rows as ``row_id``, ``origin``, ``is_fraud`` and ``columns``."""
    original_df = df.selectExpr("row_id", "'given' AS origin", "is_fraud", *columns)
    synthetic_df = synthesise_minority_rows(df, columns, counts, search=search)
    return original_df.union(
        synthetic_df.selectExpr("bigint(NULL)", "'synthetic'", "is_fraud", *columns)
    )
