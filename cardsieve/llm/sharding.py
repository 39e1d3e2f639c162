"""Stratified sharding: split a corpus into shards that preserve its source distribution.

The rows of each source are shuffled by a seeded hash and ranked. Sorting all rows by *fractional
rank*, the rank divided by the source's row count, interleaves the sources proportionally, so any
contiguous range matches the distribution. Shards are consecutive, equal-sized ranges of that order.

Both rankings split their sort order into buckets (``cell``), number the rows within each bucket
and add the row count of the preceding buckets, so no source has to fit in a single task. Only
built-in functions are used and nothing is sampled, so task retries are deterministic.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    floor,
    row_number,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

from cardsieve.functions.identity import random_fraction

SEED = 42

_ROWS_PER_CELL = 100_000
_MIN_CELLS = 4096
# Limits the size of the broadcast table of bucket offsets (two integers per row).
_MAX_CELLS = 1 << 18


def assign_shards(
    docs: DataFrame, num_shards: int, stratum_col: str = "source", seed: int = SEED
) -> DataFrame:
    """Add ``shard`` (0 to ``num_shards - 1``) and ``slot``, a gapless row index within the shard.

    Shard sizes differ by at most one row; with fewer rows than shards, some stay empty.
    Null sources form their own stratum. Ties on equal or null ids are broken by the other string
    and integer columns, and each duplicate row gets its own slot.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    total = max(docs.count(), 1)
    num_buckets = min(max(_MIN_CELLS, total // _ROWS_PER_CELL), _MAX_CELLS)
    bucketed = docs.select(
        # Wrap the source in a struct to make the join key null-safe.
        struct(stratum_col).alias("stratum"),
        random_fraction("doc_id", "shuffle", seed).alias("draw"),
        struct("*").alias("row"),
    ).withColumn("cell", floor(col("draw") * num_buckets))

    stratum_window = Window.partitionBy("stratum")
    bucket_sizes = (
        bucketed.groupBy("stratum", "cell")
        .count()
        .withColumn("before", _count_preceding_rows(stratum_window.orderBy("cell")))
        .withColumn("stratum_rows", F.sum("count").over(stratum_window))
    )
    tiebreakers = (
        f.name for f in docs.schema if isinstance(f.dataType, StringType | IntegralType)
    )
    shuffle_window = Window.partitionBy("stratum", "cell").orderBy(
        "draw", *(col("row")[name] for name in tiebreakers)
    )
    ranked = bucketed.join(bucket_sizes, ["stratum", "cell"]).withColumn(
        "rank", col("before") + row_number().over(shuffle_window) - 1
    )

    # Derive ranks from bucket sizes to count the second ranking's buckets without reading the rows.
    all_ranks = explode(sequence("before", col("before") + col("count") - 1))
    bucket_offsets = (
        _bucket_by_fractional_rank(
            bucket_sizes.withColumn("rank", all_ranks), num_buckets, seed
        )
        .groupBy("cell")
        .count()
        .select("cell", _count_preceding_rows(Window.orderBy("cell")).alias("start"))
    )
    interleave_window = Window.partitionBy("cell").orderBy(
        "fraction", "stratum", "rank"
    )
    position = col("start") + row_number().over(interleave_window) - 1
    sharded = (
        _bucket_by_fractional_rank(ranked, num_buckets, seed)
        .join(broadcast(bucket_offsets), "cell")
        .withColumn("position", position)
        .withColumn("shard", expr(f"position * {num_shards} div {total}"))
        .withColumn(
            "slot",
            expr(f"position - (shard * {total} + {num_shards - 1}) div {num_shards}"),
        )
    )
    input_cols = (
        col("row")[name].alias(name) for name in docs.drop("shard", "slot").columns
    )
    return sharded.select(*input_cols, col("shard").cast("int"), "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard, with rows in slot order when files are sorted by name."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _count_preceding_rows(window: WindowSpec) -> Column:
    return F.sum("count").over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        "count"
    )


def _bucket_by_fractional_rank(
    ranked: DataFrame, num_buckets: int, seed: int
) -> DataFrame:
    """Add the fractional rank (``fraction``) and its bucket (``cell``).

    Each source gets its own phase offset, or all single-row sources would land in the middle shard.
    """
    phase = random_fraction(xxhash64("stratum"), "phase", seed)
    fraction = (col("rank") + phase) / col("stratum_rows")
    return ranked.withColumns(
        {"fraction": fraction, "cell": floor(fraction * num_buckets)}
    )
