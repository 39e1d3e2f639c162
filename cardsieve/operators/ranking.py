"""Row numbers, running totals and quantiles for groups of any size.

A window function processes each group in a single task. These operators instead range-partition
the rows, compute within each partition, and add offsets from the preceding partitions. The
partitioned data is checkpointed because Spark samples the range boundaries, so a retry could
otherwise choose different ones.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    floor,
    isnull,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from cardsieve.operators.frames import create_local_frame
from cardsieve.workspace import checkpoint

# monotonically_increasing_id() stores the row index in these low bits and the partition id above.
_ROW_BITS = 33


def add_row_numbers(
    df: DataFrame, order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive 1-based row numbers, ordered by ``order_cols``."""
    sorted_df = checkpoint(
        df.orderBy(*order_cols).withColumn("_place", monotonically_increasing_id())
    )
    partitioned_df = sorted_df.withColumn("_range", shiftright("_place", _ROW_BITS))
    offsets, preceding_rows = [], 0
    for partition_id, row_count in sorted(
        partitioned_df.groupBy("_range").count().collect()
    ):
        offsets.append((partition_id, preceding_rows + 1 - (partition_id << _ROW_BITS)))
        preceding_rows += row_count
    offsets_df = create_local_frame(
        df.sparkSession, offsets, "_range bigint, _shift bigint"
    )
    return partitioned_df.join(broadcast(offsets_df), "_range").select(
        *df.columns, (col("_place") + col("_shift")).alias(output_col)
    )


def add_running_totals(
    df: DataFrame, group_cols: Sequence[str], order_col: str, count_cols: Sequence[str]
) -> DataFrame:
    """Add per-group ``<name>_running`` (inclusive) and ``<name>_total`` for each count column.

    ``order_col`` must be unique within a group; aggregate ties first, which also removes hot keys.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*group_cols, order_col).withColumn(
            "_range", spark_partition_id()
        )
    )
    # Wrap the group key in a struct to make the join null-safe.
    partitioned_df = partitioned_df.withColumn(
        "_group", struct(*group_cols or [lit(0)])
    )
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # At most two rows per partition, since only its first and last groups can span partitions.
    offsets_df = (
        partitioned_df.groupBy("_group", "_range")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .select(
            "_group",
            "_range",
            count("*").over(group_window).alias("_ranges"),
            *(
                F.sum(name).over(preceding_window).alias(f"_{name}_earlier")
                for name in count_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"_{name}_total")
                for name in count_cols
            ),
        )
        .filter("_ranges > 1")
    )
    partition_window = Window.partitionBy("_range", *group_cols)
    running_window = partition_window.orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_cols = []
    for name in count_cols:
        running_total = zeroifnull(f"_{name}_earlier") + F.sum(name).over(
            running_window
        )
        group_total = coalesce(f"_{name}_total", F.sum(name).over(partition_window))
        total_cols += [
            running_total.alias(f"{name}_running"),
            group_total.alias(f"{name}_total"),
        ]
    joined_df = partitioned_df.join(broadcast(offsets_df), ["_group", "_range"], "left")
    return joined_df.select(*df.columns, *total_cols)


def compute_grouped_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles per group, ignoring nulls.

    The result has one column per key of ``probabilities``, plus ``value_count`` and ``null_count``.
    """
    value_counts_df = df.groupBy(*group_cols, value_col).agg(
        count(value_col).alias("copies"), count_if(isnull(value_col)).alias("nulls")
    )
    agg_exprs = [
        F.sum("copies").alias("value_count"),
        F.sum("nulls").alias("null_count"),
    ]
    for name, probability in probabilities.items():
        position = float(probability) * (col("copies_total") - 1)
        low, high = (
            F.min(when(col("copies_running") > round_fn(position), col(value_col)))
            for round_fn in (floor, ceil)
        )
        agg_exprs.append((low + (high - low) * F.max(position % 1)).alias(name))
    return (
        add_running_totals(value_counts_df, group_cols, value_col, ["copies"])
        .groupBy(*group_cols)
        .agg(*agg_exprs)
    )
