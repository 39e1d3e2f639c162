"""Streaming jobs, run over the archived messages of a data folder until those are worked off."""

import math

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.folders import Folder
from cardsieve.functions.features import QUARTILES
from cardsieve.models.artifacts import deploy_fitted
from cardsieve.models.baselines import ComponentEnergy
from cardsieve.models.registry import ModelFolder
from cardsieve.models.scoring import CustomModel, MeanEnsemble, Model
from cardsieve.models.training import RANDOM_FOREST, Trainer
from cardsieve.operators.joins import join_offset_ranges, lookup_join
from cardsieve.operators.quantiles import compute_exact_quantiles
from cardsieve.operators.ranking import add_row_numbers, add_running_totals
from cardsieve.plans import inputs
from cardsieve.sources.stores import DEAD_LETTER_SCHEMA, DecisionStores
from cardsieve.sources.tables import Batch, BatchTable, read_table
from cardsieve.sources.topics import BATCH_SIZE, FolderTopic, stream_table
from cardsieve.streaming import monitors, sender
from cardsieve.streaming.ingest import start_validator
from cardsieve.streaming.monitors import MetricsTable, ProgressLog
from cardsieve.streaming.queries import (
    run_stream,
    running,
    start_stream,
    wait_until_idle,
)
from cardsieve.streaming.raw import get_raw_decision_tables, start_raw_scorer
from cardsieve.streaming.redrive import get_redrive_stores, start_redrive
from cardsieve.streaming.retraining import DriftMonitor
from cardsieve.streaming.scorer import (
    StoreWriter,
    score_messages,
    start_hot_reload_scorer,
    start_scorer,
)
from cardsieve.workspace import resolve_output_folder

MICRO_BATCHES = 3

_DECISION = ("msg_id", "transaction_id", "fraud_prob", "flagged")
_PLACE = ("msg_id", "partition_id", "msg_offset")


class PlannedStop(Exception):
    """Ends a stream on purpose at its most awkward moment, to rehearse recovery."""


def stream_score_and_route(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """The live scoring service: score the message stream into the alert and clean stores."""
    model = inputs.get_model_folder(spark, data_dir).deployed()[0]
    messages = stream_table(spark, data_dir, "txn_messages", MICRO_BATCHES)
    stores = _run_scorer(
        messages, model, resolve_output_folder(spark, out_dir, "scorer")
    )
    return stores.decisions().select(*_DECISION, "store")


def stream_restart_exactly_once(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """A recovery drill: stop the scorer after a batch's write but before its commit, and restart.

    Returns every row of the three outputs; each message is there once.
    """
    out = resolve_output_folder(spark, out_dir, "restart")
    forest = inputs.get_model_folder(spark, data_dir).load("forest")
    messages = stream_table(spark, data_dir, "txn_messages", MICRO_BATCHES)
    write = StoreWriter(DecisionStores(out / "stores"))

    def write_and_stop(scored: DataFrame, batch: Batch) -> None:
        write(scored, batch)
        raise PlannedStop

    try:
        run_stream(score_messages(messages, forest), write_and_stop, out / "checkpoint")
    except StreamingQueryException as failure:
        if PlannedStop.__name__ not in str(failure):
            raise
    stores = _run_scorer(messages, forest, out)
    decided = stores.decisions().selectExpr(
        "msg_id", "store AS destination", "transaction_id", "fraud_prob"
    )
    dead = stores.read("dead_letter").selectExpr(
        "msg_id", "'dead_letter' AS destination"
    )
    return decided.unionByName(dead, allowMissingColumns=True)


def stream_resume_from_offsets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Take over from a stopped scorer: score the messages that its offset log never committed.

    ``was_started`` marks those of its unfinished batches, which it may have stored already.
    """
    forest = inputs.get_model_folder(spark, data_dir).load("forest")
    messages = stream_table(spark, data_dir, "txn_messages")
    unfinished = (
        join_offset_ranges(messages, read_table(spark, data_dir, "batch_offsets"))
        .filter("committed_at IS NULL")
        .selectExpr(*messages.columns, "batch_id IS NOT NULL AS was_started")
    )
    out = resolve_output_folder(spark, out_dir, "resume")
    decided = _run_scorer(unfinished, forest, out, "was_started boolean").decisions()
    return decided.select(
        *_PLACE, "transaction_id", "fraud_prob", "flagged", "was_started"
    )


def stream_start_at_latest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: str = "latest",
) -> DataFrame:
    """Start a new scorer when half of each partition is in the topic, and score what follows.

    The rest arrives in two deliveries: one while the scorer runs, one while it is stopped.
    """
    out = resolve_output_folder(spark, out_dir, "latest")
    forest = inputs.get_model_folder(spark, data_dir).load("forest")
    backlog, later = _split_partitions_in_half(
        read_table(spark, data_dir, "txn_messages")
    )
    topic = FolderTopic(out / "topic", None)
    topic.publish(backlog)
    deliveries = topic.prepare_deliveries(later, 2, "msg_offset")

    stores = DecisionStores(out / "stores")
    checkpoint = out / "checkpoint"
    scorer = start_scorer(
        topic.subscribe(checkpoint, None, start), forest, stores, checkpoint, 0.1
    )
    with running(scorer):
        for while_running in deliveries[:1]:
            topic.deliver(while_running)
    for while_stopped in deliveries[1:]:
        topic.deliver(while_stopped)
    decided = _run_scorer(
        topic.subscribe(checkpoint, None, start), forest, out
    ).decisions()
    return decided.select(
        "msg_id", "partition_id", "transaction_id", "fraud_prob", "flagged"
    )


def stream_dedup_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store one decision per transaction id, its first, so that retries raise no second alert.

    The archive is replayed in the order of ``msg_id``, with a restart after every delivery.
    """
    out = resolve_output_folder(spark, out_dir, "dedup")
    forest = inputs.get_model_folder(spark, data_dir).load("forest")
    topic = FolderTopic(out / "topic", None)
    stores = DecisionStores(out / "stores")
    checkpoint = out / "checkpoint"
    archive = read_table(spark, data_dir, "txn_messages")
    for delivery in topic.prepare_deliveries(archive, MICRO_BATCHES, "msg_id"):
        topic.deliver(delivery)
        messages = topic.subscribe(checkpoint, None, "earliest")
        scorer = start_scorer(
            messages, forest, stores, checkpoint, None, once_per_id=True
        )
        scorer.awaitTermination()
    return stores.decisions().select(*_DECISION)


def stream_bounded_batches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Work off a backlog in micro-batches of limited size, in offset order within each partition.

    Returns the batch that delivered each message. The size defaults to an eighth of the backlog.
    """
    out = resolve_output_folder(spark, out_dir, "backlog")
    archive = read_table(spark, data_dir, "txn_messages")
    batch_size = batch_size or max(BATCH_SIZE, math.ceil(archive.count() / 8))
    topic = FolderTopic.for_batches_of(out / "topic", batch_size)
    topic.publish(archive.orderBy("partition_id", "msg_offset"), ordered=True)

    log = BatchTable(
        out / "delivered", ", ".join(f"{column} bigint" for column in _PLACE)
    )
    messages = topic.subscribe(out / "checkpoint", batch_size, "earliest")
    run_stream(messages.select(*_PLACE), log.append, out / "checkpoint")

    delivered = log.read()
    numbers = add_row_numbers(
        delivered.select("batch_id").distinct(), ["batch_id"], "position"
    )
    return lookup_join(delivered, numbers, "batch_id", "msg_id").selectExpr(
        *_PLACE, "position - 1 AS batch_no"
    )


def csv_to_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """From file to alert: publish the CSV records, score the topic, and return the alert store."""
    out = resolve_output_folder(spark, out_dir, "file-to-alert")
    forest = inputs.get_model_folder(spark, data_dir).load("forest")
    topic = FolderTopic(out / "topic", None, sender.TRACE_SCHEMA)
    lines = read_table(spark, data_dir, "csv_lines")
    sender.send_exports(lines, topic, out / "rejected", sender.UNTHROTTLED)
    messages = topic.subscribe(out / "checkpoint", None, "earliest")
    alerts = _run_scorer(messages, forest, out, sender.TRACE_SCHEMA).read("alerts")
    return alerts.select("line_id", "file_name", "given_id", "fraud_prob")


def dead_letter_redrive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Collect the dead letters and retry them: score those that can be repaired, park the rest.

    Returns each faulty message with its original fault, where it went and what was repaired.
    """
    out = resolve_output_folder(spark, out_dir, "redrive")
    forest = inputs.get_model_folder(spark, data_dir).load("forest")
    dead_letters = BatchTable(out / "dead_letter", DEAD_LETTER_SCHEMA)
    messages = stream_table(spark, data_dir, "txn_messages")
    start_validator(
        messages, dead_letters, out / "validator-checkpoint", None
    ).awaitTermination()
    stores = get_redrive_stores(out / "stores")
    start_redrive(
        dead_letters, forest, stores, out / "redrive-checkpoint"
    ).awaitTermination()

    recovered = stores.decisions().selectExpr(
        "msg_id",
        "original_fault AS fault",
        "store AS destination",
        "transaction_id",
        "fraud_prob",
        "converted_count",
        "nulled_count",
    )
    parked = stores.read("dead_letter").selectExpr(
        "msg_id", "fault", "'parked' AS destination"
    )
    return recovered.unionByName(parked, allowMissingColumns=True)


def score_custom_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: object = ComponentEnergy(),
) -> DataFrame:
    """Score the message stream with a model object of the user's; see ``CustomModel``."""
    messages = stream_table(spark, data_dir, "txn_messages")
    stores = _run_scorer(
        messages, CustomModel(model), resolve_output_folder(spark, out_dir, "custom")
    )
    return stores.decisions().select(*_DECISION)


def train_deploy_and_score(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a forest on the history, save it, and score the message stream with the saved copy."""
    out = resolve_output_folder(spark, out_dir, "deploy")
    fitted = Trainer(inputs.read_labelled_history(spark, data_dir)).fit(RANDOM_FOREST)
    reloaded = deploy_fitted(fitted, ModelFolder(out / "models"), "forest")
    decided = _run_scorer(
        stream_table(spark, data_dir, "txn_messages"), reloaded, out
    ).decisions()
    return decided.select(
        "msg_id", "transaction_id", "is_fraud", "fraud_prob", "flagged"
    )


def stream_engineer_and_score(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score raw transactions as they arrive, once each, with the average of the deployed models.

    Their features are engineered in the stream, against the quartiles of the history's amounts.
    """
    out = resolve_output_folder(spark, out_dir, "raw-scorer")
    ensemble = MeanEnsemble(inputs.get_model_folder(spark, data_dir).deployed())
    history = read_table(spark, data_dir, "txn_history")
    quartiles = compute_exact_quantiles(history, "amount", QUARTILES)

    raw = stream_table(spark, data_dir, "raw_txns")
    tables = get_raw_decision_tables(out)
    start_raw_scorer(
        raw, ensemble, quartiles, tables, out / "checkpoint", None
    ).awaitTermination()
    return tables.read("alerts").union(tables.read("clean")).drop("run_id", "batch_id")


def stream_throughput_errors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor the stream per minute: messages, bytes, throughput and the share of faulty ones."""
    messages = stream_table(spark, data_dir, "txn_messages", MICRO_BATCHES)
    out = resolve_output_folder(spark, out_dir, "throughput")
    return MetricsTable(monitors.throughput_per_minute(messages), out).catch_up()


def stream_model_performance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor the forest's alert rate, precision and recall over a day that slides by six hours."""
    forest = inputs.get_model_folder(spark, data_dir).load("forest")
    per_window = monitors.compute_sliding_window_metrics(
        stream_table(spark, data_dir, "txn_messages"), forest
    )
    return MetricsTable(
        per_window, resolve_output_folder(spark, out_dir, "performance")
    ).catch_up()


def stream_latency_approx(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor, per hour, sketched P95 and P99 of the delay from sending to the batch's commit."""
    per_hour = monitors.compute_hourly_commit_latency(
        stream_table(spark, data_dir, "txn_messages"),
        read_table(spark, data_dir, "batch_offsets"),
    )
    return MetricsTable(
        per_hour, resolve_output_folder(spark, out_dir, "latency")
    ).catch_up()


def stream_progress_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    deliveries: int = 4,
    pace_seconds: float = 0.75,
) -> DataFrame:
    """Run the scorer under a paced sender and log its own progress, one row per micro-batch."""
    out = resolve_output_folder(spark, out_dir, "progress")
    model = inputs.get_model_folder(spark, data_dir).deployed()[0]
    topic = FolderTopic(out / "topic", None)
    checkpoint = out / "checkpoint"
    archive = read_table(spark, data_dir, "txn_messages")
    waiting = topic.prepare_deliveries(archive, deliveries, "msg_id")
    progress = ProgressLog(out / "progress")
    stores = DecisionStores(out / "stores")
    scorer = start_scorer(
        topic.subscribe(checkpoint, None), model, stores, checkpoint, 0.1
    )
    with running(scorer):
        for delivery in sender.throttle(waiting, pace_seconds):
            topic.deliver(delivery)
            progress.record(scorer)
    progress.record(scorer)
    return progress.read()


def continuous_retrain_and_swap(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, deliveries: int = 4
) -> DataFrame:
    """Replay the archive past a scorer and a drift watcher that retrains it while it runs.

    Returns one row per delivery: the predictor that drifted most, whether that caused a
    retraining, whether the new model won and was promoted, the model version current afterwards,
    and the one that scored the delivery.
    """
    out = resolve_output_folder(spark, out_dir, "continuous")
    models = ModelFolder(out / "models")
    models.deploy(inputs.get_model_folder(spark, data_dir).load("forest"))
    topic = FolderTopic(out / "topic", None)
    stores = DecisionStores(out / "stores")
    archive = read_table(spark, data_dir, "txn_messages")
    waiting = topic.prepare_deliveries(archive, deliveries, "msg_id")

    watcher = DriftMonitor(
        inputs.read_labelled_history(spark, data_dir), models, out / "watcher"
    )
    scoring = out / "scorer-checkpoint"
    watching = out / "watcher-checkpoint"
    scorer = start_hot_reload_scorer(
        topic.subscribe(scoring, None), models, stores, scoring, 0.1
    )
    with running(scorer):
        checker = start_stream(topic.subscribe(watching, None), watcher, watching, 0.1)
        with running(checker):
            for delivery in waiting:
                topic.deliver(delivery)
                wait_until_idle(scorer)
                wait_until_idle(checker)

    # Each delivery was one micro-batch of both streams.
    outcomes = stores.decisions().groupBy("batch_id")
    measures = [
        F.max("model").alias("scored_with"),
        F.sum("flagged").alias("alert_count"),
    ]
    checks = watcher.checks.read().drop("run_id", "watches")
    return checks.join(outcomes.agg(*measures), "batch_id", "left").orderBy("batch_id")


def _run_scorer(
    messages: DataFrame, model: Model, out: Folder, extra_schema: str = ""
) -> DecisionStores:
    stores = DecisionStores(out / "stores", extra_schema)
    start_scorer(
        messages, model, stores, out / "checkpoint", interval=None
    ).awaitTermination()
    return stores


def _split_partitions_in_half(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each partition's first half by offset, rounded down, and the other messages."""
    offsets = messages.selectExpr("partition_id", "msg_offset", "1L AS size")
    middles = (
        add_running_totals(offsets, ["partition_id"], "msg_offset", ["size"])
        .filter("size_running = size_total DIV 2 + 1")
        .selectExpr("partition_id", "msg_offset AS middle")
    )
    marked = lookup_join(messages, middles, "partition_id", "msg_offset")
    first = marked.filter("msg_offset < middle")
    second = marked.filter("msg_offset >= middle")
    return first.drop("middle"), second.drop("middle")
