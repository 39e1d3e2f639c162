"""Operations on stored decisions. A *document* is one row of the alert or the clean store.

A placeholder id can heavily skew the documents, so every per-id step uses map-side partial
aggregation, and joins run only between tables with one row per id.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from cardsieve.functions.times import day
from cardsieve.operators.ranking import add_running_totals

STORES = ("alerts", "clean")

_DECISION_COLUMNS = ("fraud_prob", "store", "scored_at")


def union_stores(alerts: DataFrame, clean: DataFrame) -> DataFrame:
    """Union both stores, adding a ``store`` column with each document's source."""
    tagged_alerts = alerts.withColumn("store", lit("alerts"))
    return tagged_alerts.unionByName(clean.withColumn("store", lit("clean")))


def get_latest_documents(documents: DataFrame) -> DataFrame:
    """Return the latest document per id, by ``scored_at`` then ``doc_id``, keeping all null ids.

    ``copies`` counts the id's documents and ``in_both`` flags ids found in both stores.
    """
    null_id_key = when(isnull("transaction_id"), col("doc_id"))
    per_id = documents.groupBy("transaction_id", null_id_key).agg(
        F.max(struct("scored_at", "doc_id", "fraud_prob", "store")).alias("latest"),
        count("*").alias("copies"),
        count_if(col("store") == "alerts").alias("alerts"),
    )
    return per_id.selectExpr(
        "latest.doc_id",
        "transaction_id",
        "latest.fraud_prob",
        "latest.scored_at",
        "latest.store",
        "copies",
        "alerts > 0 AND alerts < copies AS in_both",
    )


def get_latest_event_values(events: DataFrame, column: str) -> DataFrame:
    """Return ``column`` from the event with the highest ``msg_id`` for each non-null id."""
    return (
        events.filter("transaction_id IS NOT NULL")
        .groupBy("transaction_id")
        .agg(max_by(column, "msg_id").alias(column))
    )


def upsert_decisions(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert decisions by id, recording each row's ``outcome`` and ``old_prob``.

    Both inputs have one row per ``transaction_id``: ``fraud_prob``, ``store`` and ``scored_at``.
    """
    old = target.select("transaction_id", struct(*_DECISION_COLUMNS).alias("old"))
    new = updates.select("transaction_id", struct(*_DECISION_COLUMNS).alias("new"))
    joined = old.join(new, "transaction_id", "full").withColumn(
        "kept", coalesce("new", "old")
    )
    return joined.selectExpr(
        "transaction_id",
        "kept.*",
        """CASE WHEN old IS NULL THEN 'inserted'
                WHEN new IS NULL THEN 'kept'
                WHEN new.store != old.store THEN 'moved'
                ELSE 'updated' END AS outcome""",
        "old.fraud_prob AS old_prob",
    )


def running_counts(documents: DataFrame) -> DataFrame:
    """Count the documents added to each store per ``scored_at``, with daily running totals."""
    write_counts = (
        documents.groupBy("scored_at")
        .agg(*(count_if(col("store") == store).alias(store) for store in STORES))
        .withColumn("scored_day", day("scored_at"))
    )
    return add_running_totals(
        write_counts, ["scored_day"], "scored_at", STORES
    ).selectExpr(
        "scored_at",
        "alerts AS alerts_added",
        "clean AS clean_added",
        "alerts_running AS alerts_today",
        "clean_running AS clean_today",
    )


def get_top_alerts(alerts: DataFrame, daily_limit: int) -> DataFrame:
    """Return each day's highest-scoring alerts, one per non-null id, earliest first on a tie."""
    sort_key = struct(-col("fraud_prob"), "scored_at", "doc_id", "fraud_prob")
    top_per_id = (
        alerts.filter("transaction_id IS NOT NULL")
        .groupBy(day("scored_at").alias("scored_day"), "transaction_id")
        .agg(F.min(sort_key).alias("alert"))
    )
    # Spark applies the limit in every task before the shuffle, so no task receives a whole day.
    rank = row_number().over(Window.partitionBy("scored_day").orderBy("alert"))
    return top_per_id.select(
        "scored_day",
        rank.alias("queue_rank"),
        "alert.doc_id",
        "transaction_id",
        "alert.fraud_prob",
    ).filter(col("queue_rank") <= daily_limit)
