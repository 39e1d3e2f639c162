"""Publish CSV records to a topic as JSON messages, in file order and at a configurable rate."""

import logging
import math
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, floor, lit, when, xxhash64

from cardsieve.folders import Folder
from cardsieve.functions.identity import derived_uuid
from cardsieve.functions.times import timestamp_ntz_literal, utc_now
from cardsieve.operators.ranking import add_row_numbers
from cardsieve.schema import FIELD_COLUMNS
from cardsieve.sources.exports import parse_lines, get_valid_records, get_rejected_lines
from cardsieve.sources.messages import record_to_json
from cardsieve.sources.tables import write_table
from cardsieve.sources.topics import Topic
from cardsieve.workspace import checkpoint, new_temp_folder

log = logging.getLogger(__name__)

EVENTS_PER_SECOND = 20
SLICE_SECONDS = 10
FLUSH_EVERY = 10_000
TOPIC_PARTITIONS = 40
SEND_ORDER = ("file_name", "line_no")

# Lineage columns stored with each payload in a folder topic, linking a message to its source line.
TRACE_SCHEMA = (
    "line_id bigint, seq bigint, file_name string, line_no bigint, given_id string"
)

# Limits up to this size use a per-task top-k; larger ones require numbering every row.
_TOP_K_MAX_ROWS = 100_000
_UNTHROTTLED_SLICE_ROWS = 1_000_000_000


@dataclass(frozen=True)
class Replay:
    """Record range and rate limit for a replay.

    The first ``skip`` records are skipped, which allows resuming an interrupted replay, and the
    next ``limit`` are sent (0 for all). Records are published in slices of ``slice_seconds`` at
    ``rate`` per second (0 for unthrottled). A replay can stop only between slices, so
    ``min_slices`` splits even a short or unthrottled replay into that many.
    """

    rate: float = EVENTS_PER_SECOND
    limit: int = 0
    skip: int = 0
    slice_seconds: float = SLICE_SECONDS
    min_slices: int = 1

    def __post_init__(self):
        if min(self.rate, self.limit, self.skip) < 0 or self.min_slices < 1:
            raise ValueError(
                "rate, limit and skip cannot be negative, and a send needs a slice"
            )

    def slice_rows(self, total: int) -> int:
        max_rows = (
            round(self.rate * self.slice_seconds)
            if self.rate
            else _UNTHROTTLED_SLICE_ROWS
        )
        return max(1, min(max_rows, math.ceil(total / self.min_slices)))


UNTHROTTLED = Replay(rate=0)


def schedule_records(
    records: DataFrame,
    rate: float = EVENTS_PER_SECOND,
    slice_seconds: float = SLICE_SECONDS,
) -> DataFrame:
    """Number records in send order and add ``due_ms``, ``slice_no`` and ``flush_no``.

    A ``rate`` of 0 schedules every record immediately.
    """
    if rate < 0:
        raise ValueError("the rate cannot be negative")
    row_index = col("seq") - 1
    due_ms = floor(row_index * 1000 / rate) if rate else lit(0).cast("bigint")
    return add_row_numbers(checkpoint(records), SEND_ORDER, "seq").withColumns(
        {
            "due_ms": due_ms,
            "slice_no": floor(due_ms / round(slice_seconds * 1000)),
            "flush_no": floor(row_index / FLUSH_EVERY),
        }
    )


def send_exports(
    lines: DataFrame,
    topic: Topic,
    quarantine: Folder,
    config: Replay = Replay(),
    stop_event: Event | None = None,
    on_progress: Callable[[int], object] = lambda sent_count: None,
) -> int:
    """Publish valid CSV records, quarantine rejected lines and return the number sent.

    Executors parse each line once and publish the messages. Setting ``stop_event`` stops the replay
    after the current slice. The count covers messages accepted by the topic. It is passed to
    ``on_progress`` after each slice and logged even if the replay is stopped or fails.
    """
    rejected_text = when(col("line_kind") == "rejected", col("line_text"))
    parsed_df = checkpoint(
        parse_lines(lines, clean=False).withColumn("line_text", rejected_text)
    )
    write_table(get_rejected_lines(parsed_df), quarantine / f"run_id={uuid.uuid4()}")

    pending_df = _select_replay_records(get_valid_records(parsed_df), config)
    total, sent_count = pending_df.count(), 0
    id_offset = topic.reserve_ids(total) - config.skip - 1
    interval = config.slice_rows(total) / config.rate if config.rate else 0
    try:
        for slice_df in throttle(
            _iter_slices(pending_df, total, config), interval, stop_event
        ):
            sent_count += topic.publish(_to_messages(slice_df, id_offset), ordered=True)
            on_progress(sent_count)
    finally:
        log.info("sent %d of %d events", sent_count, total)
    return sent_count


def throttle(
    items: Iterable, interval: float, stop_event: Event | None = None
) -> Iterator:
    """Yield one item every ``interval`` seconds until ``stop_event`` is set.

    The schedule is fixed-rate, so the caller's processing time does not accumulate as drift.
    """
    start, stop_event = None, stop_event or Event()
    for index, item in enumerate(items):
        start = start or time.monotonic()
        if stop_event.wait(max(0.0, start + index * interval - time.monotonic())):
            return
        yield item


def _select_replay_records(records: DataFrame, config: Replay) -> DataFrame:
    """Return the records to replay, sorted, with their global row number as ``seq``."""
    last_seq = config.skip + config.limit
    if config.limit and last_seq <= _TOP_K_MAX_ROWS:
        records = records.orderBy(*SEND_ORDER).limit(last_seq)
    numbered_df = add_row_numbers(records, SEND_ORDER, "seq").filter(
        col("seq") > config.skip
    )
    return numbered_df.filter(col("seq") <= last_seq) if config.limit else numbered_df


def _iter_slices(
    pending_df: DataFrame, total: int, config: Replay
) -> Iterator[DataFrame]:
    slice_size = config.slice_rows(total)
    if total == slice_size:
        yield pending_df
    elif total:
        # Sorted Parquet lets each slice read only its own row groups.
        staged_df = write_table(
            pending_df, new_temp_folder(pending_df.sparkSession, "outbox")
        )
        for offset in range(config.skip, config.skip + total, slice_size):
            yield staged_df.filter(
                col("seq").between(offset + 1, offset + slice_size)
            ).orderBy("seq")


def _to_messages(records: DataFrame, id_offset: int) -> DataFrame:
    """Build messages with the current timestamp, filling null transaction ids deterministically."""
    generated_id = derived_uuid(
        "export", "file_name", "line_no", xxhash64(*FIELD_COLUMNS)
    )
    given_id = col("transaction_id")
    msg_id = col("seq") + id_offset
    id_cols = {"given_id": given_id, "transaction_id": coalesce(given_id, generated_id)}
    return records.withColumns(id_cols).select(
        msg_id.alias("msg_id"),
        (msg_id % TOPIC_PARTITIONS).alias("partition_id"),
        floor(msg_id / TOPIC_PARTITIONS).alias("msg_offset"),
        timestamp_ntz_literal(utc_now()).alias("sent_at"),
        record_to_json().cast("binary").alias("payload"),
        *(field.split()[0] for field in TRACE_SCHEMA.split(", ")),
    )
