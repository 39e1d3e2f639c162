"""Stateful stream deduplication that keeps the first row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, min_by, struct

from cardsieve.functions.columns import ColumnOrName


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[ColumnOrName], *order_by: str
) -> DataFrame:
    """Keep each key's row with the lowest ``order_by`` from the first micro-batch containing it.

    ``order_by`` may be omitted if all rows for a key are identical.

    Keys stay in checkpointed state indefinitely because a retry can arrive at any time.
    ``dropDuplicates`` would pick an arbitrary row in a batch and shuffle all rows of a hot key to
    one task; with partial aggregation, each task emits one row per key. ``current_timestamp()`` is
    the batch's logged timestamp, so a key is new exactly when its min and max batch times match.
    """
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*keys)
        .agg(
            min_by(struct(*stream.columns), struct("_batch_time", *order_by)).alias(
                "_first"
            ),
            (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"),
        )
        .filter("_is_new")
        .select("_first.*")
    )
