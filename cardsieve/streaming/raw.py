"""A scorer for typed transactions whose features have not been engineered upstream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cardsieve.folders import Folder
from cardsieve.functions.decisions import ALERT_THRESHOLD, decision_columns, store
from cardsieve.functions.features import engineered
from cardsieve.models.scoring import Model, with_scores
from cardsieve.sources.tables import TableSet
from cardsieve.streaming.dedup import deduplicate_stream
from cardsieve.streaming.queries import (
    ROCKSDB_STATE_SETTINGS,
    TRIGGER_SECONDS,
    start_stream,
)

_DECISION_SCHEMA = "raw_id bigint, transaction_id string, fraud_prob double, flagged int, risk_level string"


def get_raw_decision_tables(folder: Folder) -> TableSet:
    return TableSet(folder, {"alerts": _DECISION_SCHEMA, "clean": _DECISION_SCHEMA})


def start_raw_scorer(
    transactions: DataFrame,
    model: Model,
    amount_quartiles: Sequence[float | None],
    tables: TableSet,
    checkpoint: Folder,
    interval: float | None = TRIGGER_SECONDS,
    threshold: float = ALERT_THRESHOLD,
) -> StreamingQuery:
    """Compute features in the stream and write one decision per ``raw_id``.

    The quartiles are precomputed, so a decision does not depend on other rows in its batch.
    """
    features_df = transactions.withColumns(engineered(*amount_quartiles))
    # Score before deduplicating to keep the features out of the shuffle and the state store.
    scored_df = with_scores(features_df, fraud_prob=model)
    deduped_df = deduplicate_stream(
        scored_df.select("raw_id", "transaction_id", "fraud_prob"), ["raw_id"]
    )
    destination = store(threshold=threshold).alias("destination")
    routed_df = deduped_df.select(
        "raw_id", "transaction_id", *decision_columns(threshold), destination
    )
    return start_stream(
        routed_df, tables.append, checkpoint, interval, ROCKSDB_STATE_SETTINGS
    )
