"""Tests for streaming scoring, export ingestion and replay, and metrics tables."""

import json
import logging
import math
import os
import time
from datetime import timedelta
from threading import Event

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr, window

from cardsieve.folders import Folder
from cardsieve.models.scoring import CustomModel
from cardsieve.sources.exports import ExportTables, parse_lines, get_valid_records
from cardsieve.sources.stores import Connector, DecisionStores
from cardsieve.sources.tables import Batch, BatchTable
from cardsieve.sources.topics import FolderTopic
from cardsieve.streaming import sender
from cardsieve.streaming.ingest import start_export_ingest
from cardsieve.streaming.monitors import MetricsTable, read_metrics
from cardsieve.streaming.queries import run_stream, running, wait_until_idle
from cardsieve.streaming.redrive import get_redrive_stores, start_redrive
from cardsieve.streaming.scorer import (
    StoreWriter,
    score_messages,
    start_hot_reload_scorer,
    start_scorer,
)
from cardsieve.streaming.sender import UNTHROTTLED, Replay
from tests.builders import (
    NOON,
    as_bytes,
    make_lines_df,
    make_messages_df,
    make_stump_model,
)
from tests.compare import collect_rows, collect_values

FRAUD, CLEAN = {"V1": 1}, {"V1": -1}


@pytest.fixture
def topic(folder):
    return FolderTopic(folder / "topic", None)


@pytest.fixture
def stores(folder):
    return DecisionStores(folder / "stores")


@pytest.fixture
def drain(folder, topic, stores):
    """Return a function that resumes the scorer from its checkpoint and drains the topic."""

    def run_scorer(model=None, sink=stores, **options):
        checkpoint = folder / "checkpoint"
        messages_df = topic.subscribe(checkpoint, None, "earliest")
        query = start_scorer(
            messages_df, model or make_stump_model(), sink, checkpoint, None, **options
        )
        query.awaitTermination()

    return run_scorer


def test_routes_each_message_to_exactly_one_store(spark, topic, stores, drain):
    topic.publish(make_messages_df(spark, [FRAUD, CLEAN, FRAUD, "{", {}]))
    drain(make_stump_model(high=0.3), threshold=0.3)
    drain()
    msg_ids = {
        name: collect_values(stores.read(name), "msg_id") for name in stores.tables
    }
    assert msg_ids == {
        "alerts": [0, 2],
        "alerts_folder": [0, 2],
        "clean": [1, 4],
        "dead_letter": [3],
    }
    assert collect_rows(stores.read("dead_letter"), "fault", "payload") == [
        ("malformed", b"{")
    ]
    assert len(set(collect_values(stores.decisions(), "scored_at"))) == 1


def test_mirror_failure_fails_batch_and_restart_writes_no_duplicates(
    spark, folder, topic, stores, drain
):
    def make_mirrored_stores(format_name):
        mirror = Connector(format_name, {"path": (folder / "mirror").path})
        return DecisionStores(stores.folder, mirrors={"alerts": mirror})

    topic.publish(make_messages_df(spark, [FRAUD, FRAUD, CLEAN]))
    with pytest.raises(StreamingQueryException, match="unreachable"):
        drain(sink=make_mirrored_stores("unreachable"))
    drain(sink=make_mirrored_stores("parquet"))
    mirror_df = spark.read.parquet((folder / "mirror").path)
    assert collect_values(stores.decisions(), "msg_id") == [0, 1, 2]
    assert mirror_df.columns == ["_id", "transaction_id", "fraud_prob", "scored_at"]
    assert mirror_df.count() == len(set(collect_values(mirror_df, "_id"))) == 2


def test_restart_completes_staged_batch_without_rescoring(
    spark, topic, stores, drain, monkeypatch
):
    scored_count = spark.sparkContext.accumulator(0)
    original_move_to = Folder.move_to

    class CountingModel:
        feature_names = ("V1",)

        def predict_proba(self, features):
            scored_count.add(len(features))
            return features[:, 0] > 0

    def fail_on_clean_move(source, target):
        if source.path.endswith("destination=clean"):
            raise OSError("store is away")
        original_move_to(source, target)

    # Synthetic data: a duplicate ID, a missing ID, a truncated payload and a null payload.
    duplicate_event = {**FRAUD, "transaction_id": "a"}
    topic.publish(
        make_messages_df(spark, [duplicate_event, duplicate_event, CLEAN, "{", None])
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="is away"
    ):
        patch.setattr(Folder, "move_to", fail_on_clean_move)
        drain(CustomModel(CountingModel()))
    topic.publish(make_messages_df(spark, [CLEAN], first_id=5))
    drain(CustomModel(CountingModel()))
    msg_ids = {
        name: collect_values(stores.read(name), "msg_id") for name in stores.tables
    }
    assert msg_ids["alerts"] == msg_ids["alerts_folder"] == [0, 1]
    assert (msg_ids["clean"], msg_ids["dead_letter"]) == ([2, 5], [3, 4])
    assert scored_count.value == 6


def test_upstream_operator_state_survives_batch_replay(spark, folder, topic, stores):
    def drain_deduplicated(sink):
        messages_df = topic.subscribe(folder / "checkpoint", None, "earliest")
        deduplicated_df = messages_df.dropDuplicates(["msg_id"])
        start_scorer(
            deduplicated_df, make_stump_model(), sink, folder / "checkpoint", None
        ).awaitTermination()

    topic.publish(make_messages_df(spark, [FRAUD]))
    failing_stores = DecisionStores(
        stores.folder, mirrors={"alerts": Connector("unreachable", {})}
    )
    with pytest.raises(StreamingQueryException, match="unreachable"):
        drain_deduplicated(failing_stores)
    topic.publish(make_messages_df(spark, [FRAUD, CLEAN]))
    drain_deduplicated(stores)
    assert collect_values(stores.decisions(), "msg_id") == [0, 1]


def test_deduplication_state_survives_failure_and_restart(spark, topic, stores, drain):
    def make_fraud_events(*ids):
        return [{**FRAUD, "transaction_id": transaction_id} for transaction_id in ids]

    invalid_event = {"V1": "x", "transaction_id": "b"}
    topic.publish(
        make_messages_df(
            spark, [invalid_event, *make_fraud_events("a", "a", None, None, "")]
        )
    )
    failing_stores = DecisionStores(
        stores.folder, mirrors={"alerts": Connector("unreachable", {})}
    )
    with pytest.raises(StreamingQueryException):
        drain(sink=failing_stores, once_per_id=True)
    topic.publish(
        make_messages_df(spark, make_fraud_events("a", "A", "b", "", None), first_id=6)
    )
    drain(once_per_id=True)
    assert collect_values(stores.decisions(), "msg_id") == [1, 3, 4, 5, 7, 8, 10]


def test_deduplication_state_tracks_only_valid_events_with_ids(
    spark, folder, topic, stores, drain
):
    invalid_event = {"V1": "x", "transaction_id": "b"}
    topic.publish(
        make_messages_df(spark, [invalid_event, "{", FRAUD, {"transaction_id": "a"}])
    )
    drain(once_per_id=True, state_partitions=3)
    state_df = spark.read.format("statestore").load((folder / "checkpoint").path)
    assert collect_rows(state_df, "key.transaction_id") == [("a",)]
    assert (folder / "checkpoint" / "state" / 0).names() == ["0", "1", "2"]
    assert collect_values(stores.read("dead_letter"), "msg_id") == [0, 1]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_redrive_repairs_or_quarantines_each_dead_letter_once(
    spark, folder, topic, stores, drain
):
    mistyped = {
        "V1": "1e0",
        "V2": " 1",
        "V3": "1e999",
        "V4": [1],
        "V5": "01",
        "V6": None,
        "x": "1",
    }
    unrecoverable = ["[{}, {}]", "[[{}]]", "[{},]", "[]", None, b'[{"x": "\xff"}]']
    payloads = [mistyped, ' [{"V1": "-2", "transaction_id": 1.50}]\n', *unrecoverable]
    redrive_stores = get_redrive_stores(folder / "retried")
    for first_id, batch_payloads in ((0, payloads), (10, ['[{"V1": 3, "V2": NaN}]'])):
        topic.publish(make_messages_df(spark, batch_payloads, first_id))
        drain()
        query = start_redrive(
            stores.tables["dead_letter"],
            make_stump_model(),
            redrive_stores,
            folder / "retry",
        )
        query.awaitTermination()
    columns = "msg_id store original_fault transaction_id converted_count nulled_count".split()
    assert collect_rows(redrive_stores.decisions(), *columns) == [
        (0, "alerts", "bad_type", None, 1, 4),
        (1, "clean", "malformed", "1.50", 1, 0),
        (10, "alerts", "malformed", None, 0, 0),
    ]
    quarantined_payloads = collect_values(
        redrive_stores.read("dead_letter"), "payload", "msg_id"
    )
    assert quarantined_payloads == list(map(as_bytes, unrecoverable))


def test_margin_scores_are_rescaled_per_batch(spark, topic, stores, drain):
    topic.publish(make_messages_df(spark, [FRAUD, CLEAN, "{"]))
    drain(make_stump_model(kind="margin", low=-9.0, high=-4.0))
    assert collect_rows(stores.decisions(), "msg_id", "store") == [
        (0, "alerts"),
        (1, "clean"),
    ]


def test_nan_score_fails_stream(spark, topic, drain):
    class NaNModel:
        feature_names = ("V1",)

        def predict_proba(self, features):
            return np.full(len(features), np.nan)

    topic.publish(make_messages_df(spark, [FRAUD]))
    with pytest.raises(StreamingQueryException, match="custom gave no score"):
        drain(CustomModel(NaNModel()))


def test_task_retry_after_worker_crash_writes_no_duplicates(
    spark, topic, stores, drain
):
    class CrashOnSecondBlockModel:
        feature_names = ("V1",)
        blocks = 0

        def predict_proba(self, features):
            self.blocks += 1
            attempt = TaskContext.get().attemptNumber()
            if attempt == 0 and self.blocks == 2:
                os._exit(1)
            return np.full(len(features), float(attempt))

    messages_df = make_messages_df(spark, [FRAUD] * 15_000).coalesce(1)
    topic.publish(messages_df)
    drain(CustomModel(CrashOnSecondBlockModel()))
    assert collect_rows(stores.decisions(), "msg_id", "store") == [
        (n, "alerts") for n in range(15_000)
    ]


def test_logs_each_batch_with_counts_since_midnight(spark, stores, caplog):
    timestamps = iter([NOON, NOON, NOON, NOON + timedelta(hours=12)])
    writer = StoreWriter(stores, clock=timestamps.__next__)
    with caplog.at_level(logging.INFO, "cardsieve"):
        for batch_id, payloads in enumerate(
            [[FRAUD, CLEAN, "{"], [], [CLEAN], [FRAUD]]
        ):
            writer(
                score_messages(make_messages_df(spark, payloads), make_stump_model()),
                Batch("run", batch_id),
            )
    assert caplog.messages == [
        "batch 0: total=2 fraud=1 clean=1 mean_prob=0.5000 max_prob=0.9000"
        " alerts_today=1 clean_today=1",
        "batch 2: total=1 fraud=0 clean=1 mean_prob=0.1000 max_prob=0.1000"
        " alerts_today=1 clean_today=2",
        "batch 3: total=1 fraud=1 clean=0 mean_prob=0.9000 max_prob=0.9000"
        " alerts_today=1 clean_today=0",
    ]


def test_scorer_hot_reloads_promoted_model(spark, folder, topic, stores, models):
    models.deploy(make_stump_model(high=0.6))
    checkpoint = folder / "checkpoint"
    messages_df = topic.subscribe(checkpoint, None)
    query = start_hot_reload_scorer(messages_df, models, stores, checkpoint, 0.05)
    with running(query):
        topic.publish(make_messages_df(spark, [FRAUD]))
        wait_until_idle(query)
        models.deploy(make_stump_model(high=0.7, on="speed"))
        topic.publish(make_messages_df(spark, [{"speed": 1}], first_id=1))
    decisions = collect_rows(stores.decisions(), "model", "fraud_prob")
    assert decisions == [("forest@1", 0.6), ("forest@2", 0.7)]


def test_late_message_updates_its_window(spark, folder, topic):
    messages_df = topic.subscribe(folder / "start", None, "earliest")
    daily_counts_df = messages_df.groupBy(
        window("sent_at", "1 day").start.alias("day")
    ).count()
    table = MetricsTable(daily_counts_df, folder / "metrics")
    for day_offset_expr in ("msg_id * 400", "0"):
        sent_at = expr(f"sent_at + make_dt_interval(int({day_offset_expr}))")
        topic.publish(make_messages_df(spark, [{}, {}]).withColumn("sent_at", sent_at))
        table.catch_up()
    assert collect_values(read_metrics(table.folder), "count", "day") == [3, 1]


def traffic(count, seed, shift=0):
    """Generate events resembling the synthetic history, with V9 offset by ``shift``."""
    labels = (np.arange(count) % 10 == 0).astype(int).tolist()
    noise = np.random.default_rng(seed).normal(size=(count, 2))
    return [
        {"V1": a + 2.5 * y, "V9": b + shift, "Class": y}
        for y, (a, b) in zip(labels, noise)
    ]


def test_line_ids_are_unique_across_ingest_batches(folder, tmp_path):
    tables = ExportTables(folder / "tables")
    input_folder = (folder / "watched").create()
    for filename in ("first.csv", "second.csv"):
        (tmp_path / "watched" / filename).write_text("V1\n1\n2\n")
        start_export_ingest(
            input_folder, tables, folder / "checkpoint", None
        ).awaitTermination()
    assert collect_rows(tables.read("records"), "line_id", "line_no") == [
        (1, 2),
        (2, 3),
        (4, 2),
        (5, 3),
    ]


def test_sends_records_as_json_with_id_and_without_index_column(spark, folder, topic):
    lines_df = make_lines_df(
        spark,
        a=[",V1,V2,Amount,transaction_id", '0,,-inf,1e-7,say "hi"', "1,x,0,0,rejected"],
        b=["Class", "1", "1"],
    )
    assert sender.send_exports(lines_df, topic, folder / "rejected", UNTHROTTLED) == 3
    with_source_id, first, second = map(
        json.loads, collect_values(topic.read(), "payload", "msg_id")
    )
    assert math.isnan(with_source_id.pop("V1"))
    assert with_source_id == {
        "V2": -math.inf,
        "Amount": 1e-7,
        "transaction_id": 'say "hi"',
    }
    assert first.pop("transaction_id") != second.pop("transaction_id")
    assert first == second == {"Class": 1}
    assert collect_values(spark.read.parquet((folder / "rejected").path), "reason") == [
        "bad_number"
    ]


def test_throttled_replay_with_limit_sends_first_records_in_order(spark, folder):
    topic = FolderTopic(folder / "topic", 1, sender.TRACE_SCHEMA)
    lines_df = make_lines_df(
        spark, b=["V1", "4", "5", "6"], a=["V1", "1", "x", "2", "3"]
    )
    config = Replay(rate=20, limit=5, slice_seconds=0.1)
    assert sender.send_exports(lines_df, topic, folder / "rejected", config) == 5
    slices_df = (
        topic.read()
        .groupBy("sent_at")
        .agg(expr("sort_array(collect_list(line_id)) AS ids"))
    )
    assert collect_values(slices_df, "ids", "sent_at") == [[5, 7], [1, 8], [2]]

    sink = BatchTable(folder / "seen", "line_id bigint")
    checkpoint = folder / "checkpoint"
    run_stream(topic.subscribe(checkpoint, 1, "earliest"), sink.append, checkpoint)
    assert collect_values(sink.read(), "line_id", "batch_id") == [5, 7, 8, 1, 2]


def test_message_ids_and_partition_offsets_are_unique_across_sends(
    spark, folder, topic
):
    for name in "ab":
        sender.send_exports(
            make_lines_df(spark, **{name: ["V1", *"12345"]}), topic, folder, UNTHROTTLED
        )
    assert collect_values(topic.read(), "msg_id") == list(range(10))
    assert len(set(collect_rows(topic.read(), "partition_id", "msg_offset"))) == 10


def test_interrupted_send_reports_sent_count(spark, folder, topic, caplog):
    def interrupt(sent_count):
        raise KeyboardInterrupt

    send_args = (make_lines_df(spark, a=["V1", *"123456"]), topic, folder / "rejected")
    stop_event = Event()
    with caplog.at_level(logging.INFO, "cardsieve"):
        with pytest.raises(KeyboardInterrupt):
            sender.send_exports(
                *send_args, Replay(0, min_slices=3), on_progress=interrupt
            )
        assert (
            sender.send_exports(
                *send_args,
                Replay(0.001, skip=2),
                stop_event,
                lambda _: stop_event.set(),
            )
            == 1
        )
        assert sender.send_exports(*send_args, Replay(skip=6)) == 0
    assert caplog.messages == [
        "sent 2 of 6 events",
        "sent 1 of 4 events",
        "sent 0 of 0 events",
    ]
    assert [
        json.loads(payload)["V1"] for payload in collect_values(topic.read(), "payload")
    ] == [1, 2, 3]


@pytest.mark.parametrize(("rate", "due"), [(0, [0, 0, 0]), (3, [0, 333, 666])])
def test_rate_determines_scheduled_send_times(spark, rate, due):
    records_df = get_valid_records(parse_lines(make_lines_df(spark, a=["V1", *"123"])))
    assert (
        collect_values(sender.schedule_records(records_df, rate), "due_ms", "seq")
        == due
    )


def test_throttle_waits_between_items():
    start = time.monotonic()
    assert list(sender.throttle("abc", 0.05)) == ["a", "b", "c"]
    assert time.monotonic() - start >= 0.1
