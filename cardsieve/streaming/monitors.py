"""Monitoring tables for a running stream: windowed metrics and query progress."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, length, max_by, struct, window, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from cardsieve.folders import Folder
from cardsieve.functions.decisions import flagged
from cardsieve.functions.times import millis_between
from cardsieve.models.scoring import Model, with_scores
from cardsieve.operators import metrics
from cardsieve.operators.frames import create_local_frame
from cardsieve.operators.joins import join_offset_ranges
from cardsieve.operators.quantiles import approx_quantiles
from cardsieve.sources.messages import parse_valid_events, parse_messages
from cardsieve.sources.tables import BatchTable
from cardsieve.streaming.queries import TRIGGER_SECONDS, start_stream


def throughput_per_minute(messages: DataFrame) -> DataFrame:
    """Compute message count, payload bytes and error rate per minute of ``sent_at``."""
    return (
        parse_messages(messages)
        .groupBy(window("sent_at", "1 minute").start.alias("minute_start"))
        .agg(
            count("*").alias("message_count"),
            count("fault").alias("faulty_count"),
            F.sum(zeroifnull(length("payload"))).alias("payload_bytes"),
            (count("*") / 60).alias("per_second"),
            (count("fault") / count("*")).alias("error_rate"),
        )
    )


def compute_sliding_window_metrics(
    messages: DataFrame,
    model: Model,
    duration: str = "24 hours",
    slide: str = "6 hours",
) -> DataFrame:
    """Compute a model's alert rate per window, plus precision and recall on labelled events."""
    events = parse_valid_events(
        messages.filter("sent_at IS NOT NULL"), model.feature_names
    )
    return (
        with_scores(events, fraud_prob=model)
        .groupBy(window("sent_at", duration, slide).start.alias("window_start"))
        .agg(
            count("*").alias("event_count"),
            avg(flagged()).alias("alert_rate"),
            *metrics.confusion_counts(flagged()),
        )
        .transform(metrics.with_measures, *metrics.CLASS_MEASURES)
    )


def compute_hourly_commit_latency(
    messages: DataFrame, offset_log: DataFrame
) -> DataFrame:
    """Compute approximate hourly P95 and P99 latency from message send to batch commit."""
    percentiles = approx_quantiles("delay", [0.95, 0.99])
    return (
        join_offset_ranges(
            messages.drop("payload"), offset_log.filter("committed_at IS NOT NULL")
        )
        .filter("committed_at >= sent_at")
        .withColumn("delay", millis_between("sent_at", "committed_at"))
        .groupBy(window("committed_at", "1 hour").start.alias("hour_start"))
        .agg(
            count("*").alias("measured_count"),
            percentiles[0].alias("p95_ms"),
            percentiles[1].alias("p99_ms"),
            F.max("delay").alias("max_ms"),
        )
    )


class MetricsTable:
    """Persists a streaming aggregate as a table keyed by its first column.

    Each micro-batch appends only its updated rows, and readers select the latest row per key.
    There is no watermark, so arbitrarily late messages still update their window. State grows
    with the number of windows, not with message volume.
    """

    def __init__(self, aggregate: DataFrame, folder: Folder):
        self.aggregate = aggregate
        self.folder = folder
        self._changes = BatchTable(
            folder / "changes", aggregate.schema.toNullable().toDDL()
        )

    def start(
        self,
        interval: float | None = TRIGGER_SECONDS,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        sink = self._changes.append
        checkpoint = self.folder / "checkpoint"
        return start_stream(
            self.aggregate, sink, checkpoint, interval, None, state_partitions
        )

    def catch_up(self) -> DataFrame:
        """Process all available input and return the updated table."""
        self.start(interval=None).awaitTermination()
        return _get_latest_per_key(self._changes.read())


def read_metrics(folder: Folder) -> DataFrame:
    """Read the current rows of a ``MetricsTable``. Requires at least one completed micro-batch."""
    return _get_latest_per_key(folder.spark.read.parquet((folder / "changes").path))


def _get_latest_per_key(changes: DataFrame) -> DataFrame:
    columns = changes.drop("run_id", "batch_id").columns
    latest_row = max_by(struct(*columns), "batch_id").alias("last")
    return changes.groupBy(columns[0]).agg(latest_row).select("last.*")


class ProgressLog:
    """Stores the row counts, rates and durations that Spark reports for each micro-batch."""

    SCHEMA = (
        "batch_id bigint, started_at timestamp_ntz, input_rows bigint,"
        " input_rows_per_second double, processed_rows_per_second double,"
        " write_ms bigint, duration_ms bigint"
    )

    def __init__(self, folder: Folder):
        self.folder = folder.create()
        self._last_batch = -1

    def record(self, query: StreamingQuery) -> None:
        """Append the batches completed since the last call. Spark retains only the last 100."""
        rows = [
            (
                progress.batchId,
                datetime.fromisoformat(progress.timestamp).replace(tzinfo=None),
                progress.numInputRows,
                progress.inputRowsPerSecond,
                progress.processedRowsPerSecond,
                progress.durationMs["addBatch"],
                progress.durationMs["triggerExecution"],
            )
            for progress in query.recentProgress
            if progress.batchId > self._last_batch and "addBatch" in progress.durationMs
        ]
        if rows:
            progress_df = create_local_frame(self.folder.spark, rows, self.SCHEMA)
            progress_df.coalesce(1).write.parquet(self.folder.path, "append")
            self._last_batch = rows[-1][0]

    def read(self) -> DataFrame:
        return self.folder.spark.read.schema(self.SCHEMA).parquet(self.folder.path)
