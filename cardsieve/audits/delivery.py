"""Delivery audits: reconciliation, end-to-end latency and consumer lag.

A placeholder transaction id can cause heavy key skew. Events and documents are therefore unioned
and aggregated by id instead of joined, which allows map-side partial aggregation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, when

from cardsieve.functions.times import day, millis_between
from cardsieve.operators.joins import join_offset_ranges, lookup_join
from cardsieve.operators.ranking import compute_grouped_quantiles

LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99, "max_ms": 1.0}


def reconcile(consumed_events: DataFrame, documents: DataFrame) -> DataFrame:
    """Return ids whose documents don't match the consumed events, classified by ``finding``."""
    combined = consumed_events.selectExpr("transaction_id", "'topic' AS store").union(
        documents.select("transaction_id", "store")
    )
    counts_by_id = (
        combined.filter("transaction_id IS NOT NULL")
        .groupBy("transaction_id")
        .agg(
            count_if(col("store") == "topic").alias("consumed"),
            count_if(col("store") == "alerts").alias("alert_docs"),
            count_if(col("store") == "clean").alias("clean_docs"),
        )
    )
    return counts_by_id.selectExpr(
        "*",
        """CASE WHEN consumed = 0 THEN 'orphan'
                WHEN alert_docs + clean_docs < consumed THEN 'lost'
                WHEN alert_docs + clean_docs > consumed THEN 'duplicated'
                WHEN alert_docs > 0 AND clean_docs > 0 THEN 'conflict' END AS finding""",
    ).filter("finding IS NOT NULL")


def latency_by_day(events: DataFrame, documents: DataFrame) -> DataFrame:
    """Compute exact daily latency quantiles, from each id's first send to its first decision.

    Negative latencies are caused by clock skew; they are counted but excluded from the quantiles.
    """
    first_timestamps = (
        events.select("transaction_id", "sent_at")
        .unionByName(
            documents.select("transaction_id", "scored_at"), allowMissingColumns=True
        )
        .filter("transaction_id IS NOT NULL")
        .groupBy("transaction_id")
        .agg(F.min("sent_at").alias("sent_at"), F.min("scored_at").alias("scored_at"))
    )
    latency_ms = millis_between("sent_at", "scored_at")
    latencies = first_timestamps.filter(
        "sent_at IS NOT NULL AND scored_at IS NOT NULL"
    ).select(
        day("scored_at").alias("scored_day"),
        when(latency_ms >= 0, latency_ms).alias("delay"),
    )
    return compute_grouped_quantiles(
        latencies, ["scored_day"], "delay", LATENCY_QUANTILES
    ).withColumnsRenamed(
        {"value_count": "measured_count", "null_count": "negative_count"}
    )


def lag_by_partition(messages: DataFrame, offset_log: DataFrame) -> DataFrame:
    """Report consumer lag and skipped messages for each partition.

    A message is skipped if it precedes the committed offset but is in no committed offset range.
    """
    committed_offsets = offset_log.groupBy("partition_id").agg(
        expr("max(IF(committed_at IS NULL, NULL, end_offset)) AS committed_offset")
    )
    with_commits = join_offset_ranges(
        messages.drop("payload"), offset_log.filter("committed_at IS NOT NULL")
    )
    is_waiting = expr("coalesce(msg_offset >= committed_offset, true)")
    partition_stats = (
        lookup_join(
            with_commits, committed_offsets, "partition_id", "msg_offset", how="left"
        )
        .groupBy("partition_id")
        .agg(
            count("*").alias("message_count"),
            (F.max("msg_offset") + 1).alias("next_offset"),
            count_if(is_waiting).alias("waiting_count"),
            count_if(~is_waiting & isnull("committed_at")).alias("skipped_count"),
            F.min(when(is_waiting, col("sent_at"))).alias("oldest_waiting_at"),
        )
    )
    return partition_stats.join(committed_offsets, "partition_id", "full").selectExpr(
        "partition_id",
        "coalesce(message_count, 0) AS message_count",
        "next_offset",
        "committed_offset",
        "coalesce(waiting_count, 0) AS waiting_count",
        "coalesce(skipped_count, 0) AS skipped_count",
        "oldest_waiting_at",
    )
