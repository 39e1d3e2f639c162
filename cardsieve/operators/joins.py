"""Joins that keep partitions balanced when the join key is skewed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lit,
    log2,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from cardsieve.operators.frames import unique_column_name
from cardsieve.workspace import checkpoint

BROADCAST_ROWS = 200_000
ROWS_PER_SALT = 100_000

_BUCKET_BITS = 6
_MAX_BUCKETS = 2**_BUCKET_BITS + 1


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    broadcast_rows: int = BROADCAST_ROWS,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join ``df`` to a narrow lookup table on ``key``; ``how`` is inner, left, semi or anti.

    The lookup is counted, and broadcast only if it is small. Otherwise both sides are shuffled,
    with hot keys salted by the column ``spread_by``, which should vary within a key.
    """
    lookup = checkpoint(lookup)
    if lookup.count() <= broadcast_rows:
        return df.join(broadcast(lookup), key, how)
    salt = unique_column_name("salt", df, lookup)
    salted_df, salted_lookup = salt_hot_keys(
        df, lookup, key, spread_by, salt, rows_per_salt
    )
    return salted_df.join(salted_lookup, [key, salt], how).drop(salt)


def salt_hot_keys(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    salt: str,
    rows_per_salt: int,
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of a join with an extra join key, ``salt``, that splits the hot keys.

    A key gets one salt per ``rows_per_salt`` rows, and its lookup row is replicated for each;
    other keys get the single salt 0. The hot keys are broadcast, so for very large tables
    ``rows_per_salt`` is increased to leave at most ``BROADCAST_ROWS`` of them.
    """
    key_counts = checkpoint(
        df.groupBy(key).count().filter(col("count") > rows_per_salt)
    )
    hot_row_count = key_counts.agg(F.sum("count")).first()[0] or 0
    rows_per_salt = max(rows_per_salt, hot_row_count // BROADCAST_ROWS)
    hot_keys = broadcast(
        key_counts.filter(col("count") > rows_per_salt).select(
            key, ceil(col("count") / rows_per_salt).alias(salt)
        )
    )
    num_salts = coalesce(salt, lit(1))
    return (
        df.join(hot_keys, key, "left").withColumn(
            salt, pmod(xxhash64(spread_by), num_salts)
        ),
        lookup.join(hot_keys, key, "left").withColumn(
            salt, explode(sequence(lit(0), num_salts - 1))
        ),
    )


def join_offset_ranges(
    messages: DataFrame, ranges: DataFrame, broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Left join each message to the offset range containing it, adding the range's other columns.

    A range covers ``start_offset`` (inclusive) to ``end_offset`` (exclusive) in its
    ``partition_id``; the ranges of a partition must not overlap. ``messages`` may be a stream.

    The join key is partition and offset bucket, so a hot partition spreads over many tasks and a
    message is compared only with nearby ranges. Ranges are grouped into size classes, each with
    buckets 64 times wider than the last: a range then covers at most 65 buckets and a bucket
    overlaps at most 65 ranges. There is one join per class in use, usually one or two. A class
    with few ranges is broadcast, so that a few very long ranges cannot skew messages into one task.
    """
    payload_cols = ranges.drop("partition_id", "start_offset", "end_offset").columns
    start = col("start_offset")
    end = col("end_offset")
    offset = col("msg_offset")
    size_class = greatest(floor(log2(end - start) / _BUCKET_BITS), lit(1))
    sized_ranges = ranges.filter(start < end).withColumn(
        "shift", size_class * _BUCKET_BITS
    )
    range_counts = dict(sized_ranges.groupBy("shift").count().collect()) or {
        _BUCKET_BITS: 0
    }

    joined, match_cols = messages, []
    for shift, count in sorted(range_counts.items()):
        match_cols.append(f"_range_{shift}")
        bucket_ids = sequence(shiftright(start, shift), shiftright(end - 1, shift))
        buckets = sized_ranges.filter(col("shift") == shift).select(
            col("partition_id").alias("_partition"),
            explode(bucket_ids).alias("_bucket"),
            start,
            end,
            struct(*payload_cols).alias(match_cols[-1]),
        )
        if count * _MAX_BUCKETS <= broadcast_rows:
            buckets = broadcast(buckets)
        join_condition = [
            col("partition_id") == col("_partition"),
            shiftright(offset, shift) == col("_bucket"),
            start <= offset,
            offset < end,
        ]
        joined = joined.join(buckets, join_condition, "left").select(
            *messages.columns, *match_cols
        )
    payload = coalesce(*match_cols)
    return joined.select(
        *messages.columns, *(payload[name].alias(name) for name in payload_cols)
    )
