"""Stratified random splits with exact sizes per class."""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from cardsieve.functions.identity import random_key
from cardsieve.operators.quantiles import compute_order_statistics

SEED = 42

# Each fraction applies to the rows left by earlier splits, rounded up. The remainder is 'train'.
TRAIN_TEST_FRACTIONS = {"test": Fraction(3, 10)}
TRAIN_VALID_TEST_FRACTIONS = {"test": Fraction(1, 5), "valid": Fraction(1, 5)}


def stratified_split(
    labelled_df: DataFrame,
    fractions: Mapping[str, Fraction] = TRAIN_TEST_FRACTIONS,
    key_col: str = "row_id",
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column. Rows need an ``is_fraud`` label and a unique integer ``key_col``.

    Rows are assigned in order of their key's hash. Ranking them would process each class in a
    single task, so each hash is instead compared with the hash at each split's cutoff rank. This
    avoids shuffling the rows and is independent of input partitioning and order.
    """

    def get_cutoff_ranks(class_size: int) -> list[int]:
        """Return the last rank of each split for a class with ``class_size`` rows."""
        ranks, assigned_count = [], 0
        for fraction in fractions.values():
            assigned_count += math.ceil((class_size - assigned_count) * fraction)
            ranks.append(assigned_count)
        return ranks

    if not all(0 < fraction <= 1 for fraction in fractions.values()):
        raise ValueError("every share must be above 0 and at most 1")
    key_hash = random_key(key_col, "split", seed)
    class_hashes = [when(col("is_fraud") == label, key_hash) for label in (0, 1)]
    split_exprs = [
        when(class_hash <= stats.values[rank], split_name)
        for class_hash, stats in zip(
            class_hashes,
            compute_order_statistics(labelled_df, class_hashes, get_cutoff_ranks),
        )
        for split_name, rank in zip(fractions, get_cutoff_ranks(stats.count))
        if stats.count
    ]
    return labelled_df.withColumn("split", coalesce(*split_exprs, lit("train")))
