"""Ingestion jobs: load CSV exports, replay them as messages and parse those messages."""

from datetime import datetime
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    regexp_extract,
    size,
    split,
    substring_index,
    when,
)

from cardsieve.functions.identity import derived_uuid
from cardsieve.functions.times import timestamp_ntz_literal
from cardsieve.operators.joins import lookup_join
from cardsieve.operators.ranking import add_row_numbers
from cardsieve.plans import inputs
from cardsieve.schema import FIELD_COLUMNS
from cardsieve.sources import exports
from cardsieve.sources.exports import LINE_COLUMNS, ExportTables
from cardsieve.sources.messages import parse_messages
from cardsieve.sources.stores import DEAD_LETTER_SCHEMA
from cardsieve.sources.tables import BatchTable, read_table, write_table
from cardsieve.sources.topics import FolderTopic, stream_table
from cardsieve.streaming import sender
from cardsieve.streaming.ingest import (
    build_load_report,
    start_export_ingest,
    start_validator,
)
from cardsieve.workspace import resolve_output_folder, resolve_output_table


def csv_load_typed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load CSV exports with differing headers into one typed table, and return its records.

    Rejected lines are written to a separate table with the rejection reason.
    """
    tables = ExportTables(resolve_output_folder(spark, out_dir, "exports"))
    tables.load(read_table(spark, data_dir, "csv_lines"))
    return tables.read("records").drop("line_no", "run_id", "batch_id")


def csv_rejected_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return rejected CSV lines with reasons. The output table also includes the raw text."""
    rejected_df = exports.get_rejected_lines(
        exports.parse_lines(read_table(spark, data_dir, "csv_lines"))
    )
    return write_table(
        rejected_df, resolve_output_table(spark, out_dir, "rejected")
    ).drop("line_text")


def csv_stream_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, deliveries: int = 2
) -> DataFrame:
    """Restore archived exports to a watched folder, ingest them and return a per-file report.

    The files arrive in ``deliveries`` batches, and the streaming query is restarted for each one.
    """
    output_folder = resolve_output_folder(spark, out_dir, "ingest")
    lines_df = read_table(spark, data_dir, "csv_lines")
    # Archived file names may not be valid paths, so restore each file under a numeric ID.
    files_df = add_row_numbers(
        lines_df.filter("line_no = 1").select("file_name"), ["file_name"], "file_no"
    )
    batched_lines_df = lookup_join(
        lines_df, files_df, "file_name", "line_no"
    ).withColumn("delivery", col("file_no") % deliveries)
    exports.write_csv_files(
        batched_lines_df, output_folder / "restored", ["delivery", "file_no"]
    )
    tables = ExportTables(output_folder / "tables")
    for name in (output_folder / "restored").names():
        (output_folder / "restored" / name).move_to(output_folder / "watched" / name)
        start_export_ingest(
            output_folder / "watched", tables, output_folder / "checkpoint", None
        ).awaitTermination()

    file_no = regexp_extract("file_name", "file_no=([0-9]+)", 1).cast("bigint")
    return files_df.join(
        build_load_report(tables, file_no.alias("file_no")), "file_no"
    ).drop("file_no")


def history_csv_export_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the training table as CSV with a header and index, and read it back losslessly."""
    csv_folder = resolve_output_table(spark, out_dir, "history-csv")
    exports.write_history_csv(read_table(spark, data_dir, "txn_history"), csv_folder)
    return exports.read_history_csv(csv_folder)


def csv_publish_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish each CSV record as a JSON message with an ID, and return the topic's messages."""
    output_folder = resolve_output_folder(spark, out_dir, "publish")
    topic = FolderTopic(output_folder / "topic", None, sender.TRACE_SCHEMA)
    lines_df = read_table(spark, data_dir, "csv_lines")
    sender.send_exports(lines_df, topic, output_folder / "rejected", sender.UNTHROTTLED)
    # transaction_id is the last JSON field, and all commas before it are field separators.
    payload_text = col("payload").cast("string")
    json_fields = split(substring_index(payload_text, '"transaction_id"', 1), ",")
    return parse_messages(topic.read()).select(
        "line_id",
        "given_id",
        "transaction_id",
        size(json_fields).alias("key_count"),
        "amount",
        payload_text.alias("payload"),
    )


def replay_schedule(
    spark: SparkSession, data_dir: str, rate: float = sender.EVENTS_PER_SECOND
) -> DataFrame:
    """Schedule CSV records for replay at ``rate`` events per second; 0 disables throttling."""
    records_df = exports.get_valid_records(
        exports.parse_lines(read_table(spark, data_dir, "csv_lines"))
    )
    return sender.schedule_records(records_df.select(*LINE_COLUMNS), rate).drop(
        *sender.SEND_ORDER
    )


def replay_first_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, limit: int = 1000
) -> DataFrame:
    """Publish and return the first ``limit`` records as a trial replay; 0 means no limit."""
    output_folder = resolve_output_folder(spark, out_dir, "replay")
    topic = FolderTopic(output_folder / "topic", None, sender.TRACE_SCHEMA)
    lines_df = read_table(spark, data_dir, "csv_lines")
    sender.send_exports(
        lines_df, topic, output_folder / "rejected", sender.Replay(rate=0, limit=limit)
    )
    return parse_messages(topic.read()).select(
        "seq", *LINE_COLUMNS, "given_id", "amount"
    )


def send_interrupt_and_continue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, rate: float = 0
) -> DataFrame:
    """Simulate an interrupted replay: stop after the first slice, then resume from the sent count.

    Returns the topic's messages, each with its send attempt number and that attempt's sent count.
    """
    output_folder = resolve_output_folder(spark, out_dir, "interrupted")
    topic = FolderTopic(output_folder / "topic", None, sender.TRACE_SCHEMA)
    send_args = (
        read_table(spark, data_dir, "csv_lines"),
        topic,
        output_folder / "rejected",
    )
    config = sender.Replay(rate, min_slices=3)
    stop_event = Event()
    first_count = sender.send_exports(
        *send_args, config, stop_event, on_progress=lambda sent: stop_event.set()
    )
    last_sent_msg_id = topic.read().selectExpr("max(msg_id)").first()[0]
    second_count = sender.send_exports(
        *send_args, sender.Replay(rate, skip=first_count)
    )

    is_first_attempt = col("msg_id") <= lit(last_sent_msg_id)
    return parse_messages(topic.read()).select(
        "line_id",
        "seq",
        "amount",
        when(is_first_attempt, 1).otherwise(2).alias("send_no"),
        when(is_first_attempt, first_count)
        .otherwise(second_count)
        .cast("bigint")
        .alias("reported_count"),
        "msg_id",
        "partition_id",
        "msg_offset",
    )


def parse_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse raw messages into a typed, flat event table, dropping invalid messages."""
    events_df = inputs.events(spark, data_dir).select(
        "msg_id", "sent_at", "transaction_id", *FIELD_COLUMNS
    )
    return write_table(events_df, resolve_output_table(spark, out_dir, "events"))


def dead_letter_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the message stream and return the dead-letter records with their failure reasons."""
    output_folder = resolve_output_folder(spark, out_dir, "validate")
    dead_letter_table = BatchTable(output_folder / "dead_letter", DEAD_LETTER_SCHEMA)
    messages_df = stream_table(spark, data_dir, "txn_messages")
    start_validator(
        messages_df, dead_letter_table, output_folder / "checkpoint", None
    ).awaitTermination()
    return dead_letter_table.read().selectExpr(
        "msg_id",
        "partition_id",
        "msg_offset",
        "fault",
        "bigint(coalesce(length(payload), 0)) AS payload_bytes",
        "bad_field",
    )


def assign_ids_and_times(
    spark: SparkSession, data_dir: str, load_time: datetime = inputs.DEFAULT_RUN_TIME
) -> DataFrame:
    """Deduplicate raw transactions, generate missing IDs and set missing times to ``load_time``."""
    raw_df = read_table(spark, data_dir, "raw_txns").selectExpr(
        "raw_id",
        "IF(trim(transaction_id) = '', NULL, transaction_id) AS given_id",
        "event_time",
    )
    return raw_df.distinct().select(
        "raw_id",
        "given_id",
        coalesce("given_id", derived_uuid("raw", "raw_id")).alias("transaction_id"),
        isnull("given_id").alias("id_assigned"),
        coalesce("event_time", timestamp_ntz_literal(load_time)).alias("event_time"),
        isnull("event_time").alias("time_assigned"),
    )
