"""Exact deduplication that handles heavy hitters separately to avoid skew.

Texts are compared by their SHA-256 digests. Misra-Gries summaries identify candidate heavy
hitters, and a second pass counts them exactly and selects the id to keep. That result is
broadcast, so duplicates of a frequent text are resolved map-side. Only the remaining digests are
shuffled, and none of them accounts for more than ``1 / (counters + 1)`` of the rows.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    isnull,
    lit,
    lower,
    row_number,
    sha2,
    unhex,
)

from cardsieve.operators.frames import unique_column_name
from cardsieve.workspace import materialise_as_parquet

COUNTERS = 4096


def mark_exact_duplicates(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Among rows with identical text, the one with the largest id is kept; null ids rank last.
    Duplicate rows each count towards ``group_size`` and get the same result.
    """
    digests = materialise_as_parquet(
        docs.select("doc_id", _digest().alias("digest")), "digests"
    )
    hot_keys = broadcast(heavy_hitters(digests, counters))
    remaining = digests.join(hot_keys, "digest", "anti")
    grouped = digests.join(hot_keys, "digest").unionByName(
        remaining.join(_aggregate_duplicate_groups(remaining), "digest")
    )
    return grouped.select(
        "doc_id",
        "keep_id",
        "group_size",
        col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Return exactly one row per distinct text, the one that ``mark_exact_duplicates`` keeps.

    Duplicates of a frequent text are filtered out before the texts are shuffled.
    """
    digests = materialise_as_parquet(
        docs.select("doc_id", _digest().alias("digest")), "digests"
    )
    digest_col, keep_id_col, rank_col = (
        unique_column_name(name, docs) for name in ("digest", "keep_id", "place")
    )
    hot_keys = (
        heavy_hitters(digests, counters)
        .select("digest", "keep_id")
        .toDF(digest_col, keep_id_col)
    )
    window = Window.partitionBy(digest_col).orderBy(desc_nulls_last("doc_id"))
    return (
        docs.withColumn(digest_col, _digest())
        .join(broadcast(hot_keys), digest_col, "left")
        .filter(isnull(keep_id_col) | (col("doc_id") == col(keep_id_col)))
        .withColumn(rank_col, row_number().over(window))
        .filter(col(rank_col) == 1)
        .drop(digest_col, keep_id_col, rank_col)
    )


def heavy_hitters(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Return the exact ``keep_id`` and ``group_size`` of at most ``counters`` duplicated digests.

    These include every digest that accounts for more than ``1 / (counters + 1)`` of the rows,
    because Misra-Gries summaries are mergeable: summing them and keeping the largest counters
    gives a summary of all their rows (Agarwal et al., 2012).
    """
    summaries = digests.select("digest").mapInArrow(
        lambda batches: misra_gries(
            (batch["digest"] for batch in batches), counters
        ).to_batches(),
        "digest binary, weight bigint",
    )
    merged = summaries.groupBy("digest").agg(F.sum("weight").alias("weight"))
    candidates = (
        merged.orderBy(desc("weight"), "digest").limit(counters).select("digest")
    )
    verified = _aggregate_duplicate_groups(
        digests.join(broadcast(candidates), "digest", "semi")
    )
    return materialise_as_parquet(verified.filter("group_size > 1"), "heavy-hitters")


def misra_gries(batches: Iterable[pa.Array], counters: int) -> pa.Table:
    """Estimate counts for up to ``counters`` digests, each low by at most rows / (counters + 1)."""
    summary = pa.schema({"digest": pa.binary(), "weight": pa.int64()}).empty_table()
    for digests in batches:
        batch_table = pa.table(
            [digests, np.ones(len(digests), np.int64)], schema=summary.schema
        )
        grouped = pa.concat_tables([summary, batch_table]).group_by(
            "digest", use_threads=False
        )
        merged = grouped.aggregate([("weight", "sum")])
        weights = merged["weight_sum"].to_numpy()
        if len(weights) > counters:
            weights = weights - np.partition(weights, -counters - 1)[-counters - 1]
        summary = pa.table([merged["digest"], weights], schema=summary.schema).filter(
            weights > 0
        )
    return summary


def _digest() -> Column:
    return unhex(sha2(coalesce(col("text").cast("string"), lit("")), 256))


def _aggregate_duplicate_groups(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
