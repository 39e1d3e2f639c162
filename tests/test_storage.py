"""Tests for the failure and retry guarantees of folders, tables, stores and topics."""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime
from types import SimpleNamespace

import pytest

from cardsieve import workspace
from cardsieve.folders import Folder
from cardsieve.operators.frames import create_local_frame
from cardsieve.sources.stores import AlertsFolder, Connector
from cardsieve.sources.tables import (
    Batch,
    BatchTable,
    TableSet,
    VersionedTable,
    write_table,
)
from cardsieve.sources.topics import FolderTopic, KafkaTopic, stream_table
from cardsieve.streaming.queries import run_stream
from tests.builders import NOON, make_messages_df
from tests.compare import collect_rows, collect_values


def test_failed_write_leaves_no_visible_output(folder):
    with pytest.raises(ZeroDivisionError), (
        folder / "table"
    ).staged() as staging_folder:
        (staging_folder / "half").create()
        raise ZeroDivisionError
    assert folder.names() == []


def test_write_table_does_not_overwrite_existing_table(spark, folder):
    write_table(spark.range(2), folder / "table")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_table(spark.range(5), folder / "table")


def test_batch_append_is_idempotent_per_run(spark, folder):
    table = BatchTable(folder, "id bigint")
    batches = [
        Batch("first", 0),
        Batch("first", 0),
        Batch("first", 1),
        Batch("second", 0),
    ]
    appended = [
        table.append(spark.range(n, n + 1), batch) for n, batch in enumerate(batches)
    ]
    assert appended == [True, False, True, True]
    assert collect_rows(table.read()) == [
        (0, "first", 0),
        (2, "first", 1),
        (3, "second", 0),
    ]


def test_retry_completes_partial_multi_table_commit_with_original_routing(
    spark, folder, monkeypatch
):
    tables = TableSet(folder, {"even": "id bigint", "odd": "id bigint"})
    original_move_to = Folder.move_to

    def fail_on_odd_table(source, target):
        if "/odd/" in target.path:
            raise OSError("lost")
        original_move_to(source, target)

    routed_df = spark.range(4).selectExpr(
        "id", "IF(id % 2 = 0, 'even', 'odd') AS destination"
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(Folder, "move_to", fail_on_odd_table)
        tables.append(routed_df, Batch("run"))
    tables.append(spark.range(4).selectExpr("id", "'odd' AS destination"), Batch("run"))
    assert collect_values(tables.read("even"), "id") == [0, 2]
    assert collect_values(tables.read("odd"), "id") == [1, 3]


def test_retried_batch_stays_in_original_date_partition(spark, folder):
    tables = TableSet(folder, {"t": "id bigint"})
    first_day = date(2025, 5, 9)
    second_day = date(2025, 5, 10)
    for row_id, (batch_id, day) in enumerate(
        [(0, first_day), (0, second_day), (1, second_day)]
    ):
        df = spark.range(row_id, row_id + 1).selectExpr("id", "'t' AS destination")
        tables.append(df, Batch("run", batch_id), day)
    recent_df = tables.read("t", since=second_day)
    assert collect_rows(tables.read("t")) == [(0, "run", 0), (2, "run", 1)]
    assert collect_rows(recent_df) == [(2, "run", 1)]
    assert all(f"day={second_day}" in path for path in recent_df.inputFiles())
    assert collect_rows(tables.read("t", since=date.max)) == []


def test_concurrently_reserved_ranges_do_not_overlap(folder):
    with ThreadPoolExecutor(4) as pool:
        assert sorted(pool.map(folder.reserve, [10] * 8)) == list(range(0, 80, 10))


def test_table_replace_does_not_affect_readers_of_previous_version(spark, folder):
    table = VersionedTable(folder)
    previous_df = table.replace(spark.range(2))
    table.replace(previous_df.selectExpr("id + 10 AS id"))
    assert (collect_values(previous_df, "id"), collect_values(table.read(), "id")) == (
        [0, 1],
        [10, 11],
    )


def test_alerts_folder_skips_existing_batches(spark, folder):
    alerts = AlertsFolder(folder)
    for id_pairs in ([(1, 10), (2, 10), (3, 11)], [(3, 11), (4, 12)], []):
        rows = [(*ids, "same", 0.9, 1, NOON) for ids in id_pairs]
        alerts.append(create_local_frame(spark, rows, AlertsFolder.SCHEMA))
    assert collect_values(alerts.read(), "msg_id") == [1, 2, 3, 4]


def test_temp_folder_is_under_configured_shared_folder(spark):
    assert workspace.new_temp_folder(spark, "x").path.startswith(
        workspace.get_shared_folder(spark).path
    )


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def consume(topic, folder, **options):
    """Consume available messages and return (batch_id, msg_id) for all messages consumed so far."""
    sink = BatchTable(folder / "seen", "msg_id bigint")
    checkpoint = folder / "checkpoint"
    run_stream(topic.subscribe(checkpoint, **options), sink.append, checkpoint)
    return collect_rows(sink.read(), "batch_id", "msg_id")


def test_folder_topic_delivers_in_order_and_in_bounded_batches(spark, folder):
    topic = FolderTopic(folder / "topic", file_rows=2)
    messages_df = (
        make_messages_df(spark, ["{}"] * 9).repartition(3).orderBy("msg_offset")
    )
    assert topic.publish(messages_df, ordered=True) == 9
    consumed = consume(topic, folder, batch_size=5, start="earliest")
    assert consumed == [(n // 4, n) for n in range(9)]


def test_backlog_is_skipped_only_on_first_start(spark, folder):
    topic = FolderTopic(folder / "topic")
    topic.publish(make_messages_df(spark, ["{}"]))
    assert consume(topic, folder) == []
    topic.publish(make_messages_df(spark, ["{}"], first_id=1))
    assert consume(topic, folder) == [(0, 1)]


@pytest.mark.parametrize("files", [1, 6])
def test_stream_table_delivers_all_rows_across_micro_batches(spark, folder, files):
    messages_df = make_messages_df(spark, ["{}"] * 30).coalesce(1).repartition(files)
    write_table(messages_df, folder / "txn_messages.parquet")
    sink = BatchTable(folder / "seen", "msg_id bigint")
    run_stream(
        stream_table(spark, folder.path, "txn_messages", 3), sink.append, folder / "log"
    )
    assert collect_values(sink.read(), "msg_id") == list(range(30))
    assert set(collect_values(sink.read(), "batch_id")) == {0, 1, 2}


def test_batch_size_below_rows_per_file_is_rejected(folder):
    with pytest.raises(ValueError, match="whole file"):
        FolderTopic(folder, file_rows=100).subscribe(
            folder / "checkpoint", batch_size=10
        )


def test_kafka_options_include_batch_size_and_starting_offsets(spark):
    topic = KafkaTopic(spark, "broker:9092", "cards")
    assert topic.read_options(500, "latest") == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "cards",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
    }
    assert "maxOffsetsPerTrigger" not in topic.read_options(None, "earliest")
    assert topic.write_options()["kafka.acks"] == "all"


def test_ordered_kafka_records_preserve_order_per_key(spark):
    messages_df = make_messages_df(spark, map(str, range(9))).repartition(3)
    records = KafkaTopic.as_records(messages_df, ordered=True).collect()
    assert records == [("0", b"%d" % n) for n in range(9)]


def test_kafka_records_are_converted_to_message_schema(spark):
    sent_at = datetime(2025, 5, 6, 12, tzinfo=UTC)
    records_df = spark.createDataFrame(
        [(b"{}", 1, 2, sent_at), (None, 2, 1, sent_at)],
        "value binary, partition int, offset bigint, timestamp timestamp",
    )
    messages_df = KafkaTopic.as_messages(records_df)
    assert messages_df.dtypes == make_messages_df(spark, []).dtypes
    assert collect_rows(messages_df) == [
        (65538, 2, 1, NOON, None),
        (131073, 1, 2, NOON, b"{}"),
    ]


def test_connector_repr_does_not_expose_credentials():
    # These are dummy credentials for testing.
    connector = Connector.mongodb(
        "mongodb://user:secret@example.invalid", "cards", "alerts"
    )
    assert connector.options["collection"] == "alerts"
    assert "secret" not in repr(connector)
