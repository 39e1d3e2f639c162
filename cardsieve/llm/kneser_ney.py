"""A pair of interpolated Kneser-Ney bigram models, one for ordinary and one for toxic text.

Both n-gram orders use continuation counts: an n-gram is counted once per distinct preceding
token, and that count is split between the classes. A passage duplicated across thousands of
documents therefore has the same weight as a passage seen once.

If estimated independently, the two models would differ mostly in which rare n-grams each happened
to see. Instead, an n-gram keeps its per-class counts only if it is *discriminative*: it is at least
twice as frequent in one class, and a likelihood-ratio test (Dunning, 1993) finds the difference
significant. All other n-grams use pooled counts, which are also the final backoff for both models.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    log,
    try_divide,
    when,
    zeroifnull,
)

from cardsieve.workspace import materialise_as_parquet

CLASSES = ("ordinary", "toxic")

# Critical value of the likelihood-ratio statistic at p = 0.0001.
_SIGNIFICANCE_THRESHOLD = 15.1
_DISCRIMINATIVE_RATIO = 2
_UNIGRAM_DISCOUNT = 0.75
# With a discount of 1, the many singleton bigrams do not need to be stored.
_BIGRAM_DISCOUNT = 1.0


class ClassModels:
    """Bigram models for the ordinary and toxic classes. Tokens are 32-bit integers."""

    def __init__(self, bigrams: DataFrame):
        """Fit from rows of ``context``, ``unit`` (the token) and per-class continuation counts."""
        pooled_count = col("ordinary") + col("toxic")
        bigrams = bigrams.where(pooled_count > 0)
        unigram_counts = bigrams.groupBy("unit").agg(
            lit(0).alias("context"),
            lit(None).cast("double").alias("ceiling"),
            *(F.sum(col(c) / pooled_count).alias(c) for c in CLASSES),
        )
        unigrams = materialise_as_parquet(
            _pool_counts(materialise_as_parquet(unigram_counts, "unigram-counts")),
            "unigrams",
        )
        # A pooled bigram would mask a discriminative unigram, so cap its count to force a backoff.
        ceiling = lit(_BIGRAM_DISCOUNT).alias("ceiling")
        discriminative_tokens = broadcast(
            unigrams.where("telling").select("unit", ceiling)
        )
        bigrams = _pool_counts(bigrams.join(discriminative_tokens, "unit", "left"))
        self._unigrams = _NgramTable(unigrams, _UNIGRAM_DISCOUNT)
        self._bigrams = _NgramTable(bigrams, _BIGRAM_DISCOUNT)

        pooled = unigrams.select("unit", "shared").toArrow()
        self.units = pd.Index(pooled["unit"].to_numpy())
        counts = np.append(pooled["shared"].to_numpy(), 1.0)
        self._shared = counts / counts.sum()

    def probabilities(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return P(token | context) for each class. Unseen tokens get a pooled count of 1."""
        codes, unique_tokens = pd.factorize(tokens)
        pooled_probs = self._shared[self.units.get_indexer(unique_tokens)]
        unigram_probs = self._unigrams.interpolate(
            np.zeros_like(unique_tokens), unique_tokens, pooled_probs
        )
        return self._bigrams.interpolate(
            contexts, tokens, unigram_probs.take(codes, axis=1)
        )


class _NgramTable:
    """Discounted counts for one n-gram order, with the total and backoff mass of each context."""

    def __init__(self, counts: DataFrame, discount: float):
        entries = counts.where(greatest(*CLASSES) > discount).select(
            "context", "unit", *CLASSES
        )
        context_sums = counts.groupBy("context").agg(
            *(F.sum(c) for c in CLASSES),
            *(F.sum(least(c, lit(discount))) for c in CLASSES),
        )
        contexts, tokens, *class_counts = _to_numpy_columns(entries.toArrow())
        self._entries = pd.Index(_pack_bigram_keys(contexts, tokens))
        # The last column of each table holds the default for missing keys (index -1).
        self._kept = np.pad(
            np.maximum(np.array(class_counts) - discount, 0), [(0, 0), (0, 1)]
        )
        contexts, *sum_columns = _to_numpy_columns(context_sums.toArrow())
        self._contexts = pd.Index(contexts)
        padded = np.pad(sum_columns, [(0, 0), (0, 1)], constant_values=1)
        self._totals, self._spared = np.split(padded, 2)

    def interpolate(
        self, contexts: np.ndarray, tokens: np.ndarray, backoff_probs: np.ndarray
    ) -> np.ndarray:
        discounted_counts = self._kept.take(
            self._entries.get_indexer(_pack_bigram_keys(contexts, tokens)), axis=1
        )
        indices = self._contexts.get_indexer(contexts)
        totals = self._totals.take(indices, axis=1)
        backoff_mass = self._spared.take(indices, axis=1)
        return (discounted_counts + backoff_mass * backoff_probs) / totals


def _pool_counts(counts: DataFrame) -> DataFrame:
    """Pool the class counts of non-discriminative n-grams, capped at ``ceiling`` if it is set.

    The output flags discriminative n-grams in ``telling`` and has the pooled count in ``shared``.
    Per-class counts are divided by the class's share of the context to make them comparable with
    pooled counts. The broadcast has at most one row per distinct token in the bounded training
    sample.
    """
    pooled_count = col("ordinary") + col("toxic")
    class_shares = counts.groupBy("context").agg(
        *((F.sum(c) / F.sum(pooled_count)).alias(f"{c}_share") for c in CLASSES)
    )
    scaled = {c: try_divide(c, f"{c}_share") for c in CLASSES}
    g_statistic = 2 * sum(
        zeroifnull(col(c) * log(scaled[c] / pooled_count)) for c in CLASSES
    )
    meets_ratio = greatest(*scaled.values()) >= _DISCRIMINATIVE_RATIO * least(
        *scaled.values()
    )
    is_discriminative = meets_ratio & (g_statistic > _SIGNIFICANCE_THRESHOLD)
    capped_count = least(pooled_count, "ceiling")
    return counts.join(broadcast(class_shares), "context").select(
        "context",
        "unit",
        is_discriminative.alias("telling"),
        pooled_count.alias("shared"),
        *(
            when(is_discriminative, scaled[c]).otherwise(capped_count).alias(c)
            for c in CLASSES
        ),
    )


def _pack_bigram_keys(contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return contexts.astype(np.int64) << 32 | tokens.view(np.uint32)


def _to_numpy_columns(table: pa.Table) -> list[np.ndarray]:
    return [column.to_numpy() for column in table.columns]
