"""Message topics backed by Kafka or by a folder of Parquet files.

Both use ``MESSAGE_SCHEMA`` and implement ``publish`` and ``subscribe``, so jobs work with either.
"""

import math
import re
import time
import uuid
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftleft

from cardsieve.folders import Folder
from cardsieve.functions.columns import count_true
from cardsieve.functions.times import timestamp_to_ntz
from cardsieve.operators.quantiles import approx_quantiles
from cardsieve.schema import MESSAGE_SCHEMA
from cardsieve.sources.tables import (
    TABLE_SCHEMAS,
    parquet_writer,
    read_table,
    table_path,
)
from cardsieve.workspace import new_temp_folder

BATCH_SIZE = 1000

# By default a restarted file source skips files that are a week older than the newest it has seen.
UNLIMITED_FILE_AGE = "36500d"

_TIMESTAMP_DIGITS = 15
_ROWS_PER_TASK = 2_500


class Topic(Protocol):
    """Topic interface used by the sender and by streaming subscribers."""

    def reserve_ids(self, count: int) -> int:
        """Reserve ``count`` consecutive message IDs for one send and return the first."""

    def publish(self, messages: DataFrame, ordered: bool = False) -> int:
        """Append messages to the topic and return the number published.

        With ``ordered``, order is preserved if the input is sorted by offset within each partition.
        """

    def subscribe(
        self,
        checkpoint: Folder,
        batch_size: int | None = BATCH_SIZE,
        start: str = "latest",
    ) -> DataFrame:
        """Read the topic as a stream with at most ``batch_size`` messages per micro-batch.

        ``start`` ('latest' or 'earliest') applies only when ``checkpoint`` is new.
        """


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the Spark Kafka connector on the classpath."""

    spark: SparkSession
    servers: str
    name: str

    def reserve_ids(self, count: int) -> int:
        """Return 0. No reservation is needed because subscribers see broker-assigned offsets."""
        return 0

    def publish(self, messages: DataFrame, ordered: bool = False) -> int:
        records, observation = _observe_message_count(
            self.as_records(messages, ordered)
        )
        records.write.format("kafka").options(**self.write_options()).save()
        return observation.get.get("messages", 0)

    def subscribe(
        self,
        checkpoint: Folder,
        batch_size: int | None = BATCH_SIZE,
        start: str = "latest",
    ) -> DataFrame:
        reader = self.spark.readStream.format("kafka")
        return self.as_messages(
            reader.options(**self.read_options(batch_size, start)).load()
        )

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.linger.ms": "10",
        }

    def read_options(self, batch_size: int | None, start: str) -> dict[str, str]:
        rate_limit = {"maxOffsetsPerTrigger": str(batch_size)} if batch_size else {}
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": start,
            **rate_limit,
        }

    @staticmethod
    def as_records(messages: DataFrame, ordered: bool) -> DataFrame:
        """Convert messages to Kafka records. Kafka preserves order per key within a single task."""
        if not ordered:
            return messages.selectExpr("payload AS value")
        sorted_messages = messages.repartition("partition_id").sortWithinPartitions(
            "msg_offset"
        )
        return sorted_messages.selectExpr(
            "string(partition_id) AS key", "payload AS value"
        )

    @staticmethod
    def as_messages(records: DataFrame) -> DataFrame:
        """Convert Kafka records to messages, packing the offset and partition into ``msg_id``."""
        return records.select(
            (shiftleft("offset", 16) + col("partition")).alias("msg_id"),
            col("partition").cast("bigint").alias("partition_id"),
            col("offset").alias("msg_offset"),
            timestamp_to_ntz("timestamp").alias("sent_at"),
            col("value").alias("payload"),
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files of at most ``file_rows`` messages each.

    Each delivery is a subfolder, published by atomic rename with a millisecond timestamp prefix.
    Extra message columns are preserved like Kafka headers and read if ``header_schema``
    declares them. ``file_rows`` may be None if subscribers never set a batch size.
    """

    folder: Folder
    file_rows: int | None = BATCH_SIZE
    header_schema: str = ""

    @classmethod
    def for_batches_of(cls, folder: Folder, batch_size: int) -> "FolderTopic":
        """Create a topic with files small enough to process each micro-batch in parallel."""
        return cls(folder, batch_size // _get_task_count(folder.spark, batch_size))

    @property
    def schema(self) -> str:
        return (
            f"{MESSAGE_SCHEMA}, {self.header_schema}"
            if self.header_schema
            else MESSAGE_SCHEMA
        )

    def reserve_ids(self, count: int) -> int:
        return (self.folder / "_ids").reserve(count)

    def publish(self, messages: DataFrame, ordered: bool = False) -> int:
        """Publish messages as one delivery. ``ordered`` preserves order even across micro-batches."""
        if self.file_rows and not ordered:
            # Micro-batches are limited by file count, so small files would slow subscribers down.
            messages = messages.hint("rebalance")
        messages, observation = _observe_message_count(messages)
        staging_dir = self._write_outbox(messages, self.file_rows)
        timestamp_ms = self._next_stamp()
        if ordered:
            # Spark's file source processes files in order of modification time.
            for name in sorted(staging_dir.names(), key=_parse_task_and_file_number):
                timestamp_ms += 1
                (staging_dir / name).set_modified(timestamp_ms)
        self.deliver(staging_dir, timestamp_ms)
        return observation.get.get("messages", 0)

    def prepare_deliveries(
        self, messages: DataFrame, count: int, range_column: str
    ) -> list[Folder]:
        """Range-partition messages by an integer column into up to ``count`` folders for ``deliver``."""
        quantiles = approx_quantiles(
            range_column, [i / count for i in range(1, count + 1)]
        )
        num_rows, upper_bounds = messages.select(F.count("*"), quantiles).first()
        if not num_rows:
            return []
        delivery_index = count_true(
            col(range_column) > bound for bound in upper_bounds[:-1]
        )
        with_delivery = messages.withColumn("delivery", delivery_index)
        rows_per_file = self.file_rows or _get_rows_per_file(
            messages.sparkSession, num_rows, count
        )
        staging_dir = self._write_outbox(with_delivery, rows_per_file, "delivery")
        deliveries = (staging_dir / f"delivery={i}" for i in range(count))
        return [delivery for delivery in deliveries if delivery.exists()]

    def deliver(self, staging_dir: Folder, timestamp_ms: int | None = None) -> None:
        """Move a staged delivery into the topic, making it visible to subscribers."""
        name = f"{timestamp_ms or self._next_stamp():0{_TIMESTAMP_DIGITS}d}-{uuid.uuid4().hex}"
        staging_dir.move_to(self.folder / name)

    def read(self) -> DataFrame:
        """Read all messages delivered so far."""
        reader = self.folder.spark.read.schema(self.schema)
        return reader.parquet(self.folder.create().path, recursiveFileLookup=True)

    def subscribe(
        self,
        checkpoint: Folder,
        batch_size: int | None = BATCH_SIZE,
        start: str = "latest",
    ) -> DataFrame:
        if start not in ("latest", "earliest"):
            raise ValueError(f"start must be 'latest' or 'earliest', not {start!r}")
        reader = self.folder.spark.readStream.schema(self.schema)
        if batch_size:
            if not self.file_rows or batch_size < self.file_rows:
                raise ValueError(
                    f"a batch must hold a whole file, of {self.file_rows} messages"
                )
            reader = reader.option("maxFilesPerTrigger", batch_size // self.file_rows)
        # Persist the backlog cutoff on the first run so that restarts use the same one.
        cutoff_dir = checkpoint / "backlog_until"
        if not cutoff_dir.names():
            (cutoff_dir / (self._last_stamp() if start == "latest" else 0)).create()
        return reader.parquet(
            (
                self.folder.create() / _glob_after_timestamp(int(cutoff_dir.names()[0]))
            ).path
        )

    def _write_outbox(
        self, messages: DataFrame, rows_per_file: int | None, *partition_by: str
    ) -> Folder:
        staging_dir = self.folder / "_outbox" / uuid.uuid4().hex
        writer = parquet_writer(messages).option(
            "maxRecordsPerFile", rows_per_file or 0
        )
        writer.parquet(staging_dir.path, partitionBy=list(partition_by))
        return staging_dir

    def _last_stamp(self) -> int:
        return max(
            (int(name[:_TIMESTAMP_DIGITS]) for name in self.folder.names()), default=0
        )

    def _next_stamp(self) -> int:
        return max(self._last_stamp() + 1, time.time_ns() // 1_000_000)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, num_batches: int = 1
) -> DataFrame:
    """Read a table as a stream of about ``num_batches`` micro-batches, in no particular order.

    Files are streamed in place. If there are too few, the table is first copied into smaller files.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    table = read_table(spark, data_dir, name)
    num_files = len(table.inputFiles())
    # Use a glob so the path can match a single file; otherwise the file source requires a directory.
    path = table_path(data_dir, "{" + name + "}")
    if num_files < num_batches:
        temp_dir = new_temp_folder(spark, name)
        rows_per_file = _get_rows_per_file(spark, table.count(), num_batches)
        parquet_writer(table).option("maxRecordsPerFile", rows_per_file).parquet(
            temp_dir.path
        )
        num_files = len(temp_dir.names())
        path = temp_dir.path
    return reader.option(
        "maxFilesPerTrigger", max(1, math.ceil(num_files / num_batches))
    ).parquet(path)


def _observe_message_count(messages: DataFrame) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return messages.observe(observation, F.count("*").alias("messages")), observation


def _get_task_count(spark: SparkSession, num_rows: int) -> int:
    return max(
        1, min(spark.sparkContext.defaultParallelism, num_rows // _ROWS_PER_TASK)
    )


def _get_rows_per_file(spark: SparkSession, num_rows: int, num_batches: int) -> int:
    """Return a row count per file that lets the cluster process each batch in parallel."""
    return math.ceil(
        num_rows / num_batches / _get_task_count(spark, num_rows // num_batches)
    )


def _parse_task_and_file_number(name: str) -> tuple[int, int]:
    task_number, file_number = re.match(r"part-(\d+)-.*[-.]c(\d+)\.", name).groups()
    return int(task_number), int(file_number)


def _glob_after_timestamp(timestamp_ms: int) -> str:
    """Build a glob matching names with a later timestamp prefix, so the backlog is never read."""
    digits = f"{timestamp_ms:0{_TIMESTAMP_DIGITS}d}"
    patterns = [
        f"{digits[:i]}[{int(digit) + 1}-9]"
        for i, digit in enumerate(digits)
        if digit != "9"
    ]
    return "{" + ",".join(patterns) + "}*"
