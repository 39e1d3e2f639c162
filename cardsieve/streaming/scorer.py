"""Streaming scorer: parse messages, score valid events and route each message to one store.

Each message is processed by a single task from source to sink. A micro-batch runs as one Spark
job with no shuffle, and the same job collects its statistics.
"""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime, time

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    raise_error,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from cardsieve import workspace
from cardsieve.folders import Folder
from cardsieve.functions.decisions import ALERT_THRESHOLD, decision_columns
from cardsieve.functions.numbers import finite
from cardsieve.functions.times import timestamp_ntz_literal, utc_now
from cardsieve.models.registry import ModelFolder
from cardsieve.models.scoring import Model, rescale_per_batch, with_scores
from cardsieve.operators.metrics import decision_statistics
from cardsieve.sources.messages import parse_messages
from cardsieve.sources.stores import DecisionStores
from cardsieve.sources.tables import Batch
from cardsieve.streaming.dedup import deduplicate_stream
from cardsieve.streaming.queries import (
    ROCKSDB_STATE_SETTINGS,
    TRIGGER_SECONDS,
    start_stream,
)

log = logging.getLogger(__name__)


def score_messages(
    messages: DataFrame, model: Model, label: str | None = None
) -> DataFrame:
    """Add a ``score`` to valid events; invalid messages get a ``fault`` and keep their payload."""
    passthrough_cols = messages.drop("sent_at", "payload").columns
    return score_parsed(
        parse_messages(messages, model.feature_names), model, passthrough_cols, label
    )


def score_first_arrivals(messages: DataFrame, model: Model) -> DataFrame:
    """Like ``score_messages``, but keep only the first event per non-null transaction id.

    Only valid events with an id enter the state store; all other messages bypass deduplication.
    """
    passthrough_cols = messages.drop("sent_at", "payload").columns
    parsed_df = parse_messages(messages, model.feature_names)
    has_id = isnull("fault") & isnotnull("transaction_id")
    keyed_df, unkeyed_df = (
        score_parsed(parsed_df.filter(cond), model, passthrough_cols)
        for cond in (has_id, ~has_id)
    )
    events = keyed_df.drop("fault", "bad_field", "payload")
    deduped_df = deduplicate_stream(events, ["transaction_id"], "msg_id")
    return unkeyed_df.unionByName(deduped_df, allowMissingColumns=True)


def score_parsed(
    parsed_df: DataFrame,
    model: Model,
    passthrough_cols: Sequence[str],
    label: str | None = None,
) -> DataFrame:
    """Score messages that already have ``fault`` and field columns, keeping ``passthrough_cols``."""
    scored_df = with_scores(parsed_df, score=model)
    # Without this check a null would be stored as clean, and NaN as an alert.
    validated_score = coalesce(
        finite("score"), raise_error(f"{model.name} gave no score")
    )
    is_valid = isnull("fault")
    return scored_df.select(
        *passthrough_cols,
        "fault",
        "bad_field",
        when(~is_valid, col("payload")).alias("payload"),
        when(is_valid, col("transaction_id")).alias("transaction_id"),
        when(is_valid, col("is_fraud")).alias("is_fraud"),
        lit(label or model.name).alias("model"),
        when(is_valid, validated_score).alias("score"),
    )


class StoreWriter:
    """Adds decisions to a scored micro-batch, writes it to the stores and logs its statistics.

    Set ``rescale`` when scores are not probabilities, to rescale them within each batch first.
    """

    def __init__(
        self,
        stores: DecisionStores,
        threshold: float = ALERT_THRESHOLD,
        rescale: bool = False,
        clock: Callable[[], datetime] = utc_now,
    ):
        self.stores = stores
        self.threshold = threshold
        self.rescale = rescale
        self.clock = clock
        self._counted_since: datetime | None = None
        self._today: dict[str, int] = {}

    def __call__(self, scored_df: DataFrame, batch: Batch) -> None:
        now, observation = self.clock(), Observation()
        decisions_df = self._decide(scored_df, now).observe(
            observation, *decision_statistics()
        )
        routed_df = decisions_df.selectExpr(
            "*",
            """explode(CASE WHEN fault IS NOT NULL THEN array('dead_letter')
                            WHEN flagged = 1 THEN array('alerts', 'alerts_folder')
                            ELSE array('clean') END) AS destination""",
        )
        if self.stores.append(routed_df, batch, now.date()):
            self._report(batch, now, observation.get)
        else:
            self._counted_since = None
            log.info("batch %d: stored by an earlier attempt", batch.batch_id)

    def _decide(self, scored_df: DataFrame, now: datetime) -> DataFrame:
        if self.rescale:
            batch_df = workspace.checkpoint(scored_df.withColumn("_batch", lit(0)))
            probability_df = rescale_per_batch(batch_df, "score", "_batch")
        else:
            probability_df = scored_df.withColumn("fraud_prob", col("score"))
        passthrough_cols = scored_df.drop("score").columns
        return probability_df.select(
            *passthrough_cols,
            *decision_columns(self.threshold),
            timestamp_ntz_literal(now).alias("scored_at"),
        )

    def _report(self, batch: Batch, now: datetime, statistics: dict) -> None:
        if not statistics.get("total"):
            return
        # Recount the stores only once a day and after a restart, rather than after every batch.
        midnight = datetime.combine(now, time.min)
        if self._counted_since == midnight:
            self._today["alerts"] += statistics["fraud"]
            self._today["clean"] += statistics["clean"]
        else:
            self._today, self._counted_since = (
                self.stores.counts_since(midnight),
                midnight,
            )
        log.info(
            "batch %(batch)d: total=%(total)d fraud=%(fraud)d clean=%(clean)d"
            " mean_prob=%(mean_prob).4f max_prob=%(max_prob).4f"
            " alerts_today=%(alerts_today)d clean_today=%(clean_today)d",
            {"batch": batch.batch_id, **statistics}
            | {f"{store}_today": count for store, count in self._today.items()},
        )


def start_scorer(
    messages: DataFrame,
    model: Model,
    stores: DecisionStores,
    checkpoint: Folder,
    interval: float | None = TRIGGER_SECONDS,
    threshold: float = ALERT_THRESHOLD,
    once_per_id: bool = False,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Score a message stream and write it to the stores with exactly-once semantics.

    With ``once_per_id``, only the first event per non-null transaction id is stored, and the
    deduplication state is split across ``state_partitions`` partitions; see ``start_stream``.
    """
    scored_df = (score_first_arrivals if once_per_id else score_messages)(
        messages, model
    )
    writer = StoreWriter(stores, threshold, rescale=not model.gives_probability)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        # An already stored batch needs rescoring only to commit the state of a stateful query.
        # Call the writer anyway: the previous attempt may have stopped before updating every store.
        skip_scoring = stores.days_of(batch) and not (checkpoint / "state").exists()
        writer(batch_df.limit(0) if skip_scoring else batch_df, batch)

    return start_stream(
        scored_df,
        write_batch,
        checkpoint,
        interval,
        ROCKSDB_STATE_SETTINGS,
        state_partitions,
    )


def start_hot_reload_scorer(
    messages: DataFrame,
    models: ModelFolder,
    stores: DecisionStores,
    checkpoint: Folder,
    interval: float | None = TRIGGER_SECONDS,
    threshold: float = ALERT_THRESHOLD,
) -> StreamingQuery:
    """Start a scorer that loads newly promoted model versions between micro-batches.

    The stores' ``model`` column records the version, e.g. ``forest@2``.
    """
    name = models.deployed()[0].name
    writer = StoreWriter(stores, threshold)
    version = model = None

    def score_batch(batch_df: DataFrame, batch: Batch) -> None:
        nonlocal version, model
        if (current_version := models.current_version(name)) != version:
            version, model = current_version, models.load(name, current_version)
            writer.rescale = not model.gives_probability
            log.info(
                "batch %d: scoring with version %d of %s", batch.batch_id, version, name
            )
        writer(score_messages(batch_df, model, f"{name}@{version}"), batch)

    return start_stream(messages, score_batch, checkpoint, interval)
