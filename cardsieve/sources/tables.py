"""Read and write the Parquet tables used as job inputs and outputs."""

import posixpath
import uuid
from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit

from cardsieve.folders import Folder
from cardsieve.operators.frames import create_local_frame
from cardsieve.schema import COMPONENTS, FIELD_SCHEMA, MESSAGE_SCHEMA, to_column_names

_BATCHES_PER_FOLDER = 10_000
_DOCUMENT_SCHEMA = (
    "doc_id bigint, transaction_id string, fraud_prob double, scored_at timestamp_ntz"
)
_COMPONENT_SCHEMA = ", ".join(
    f"{column} double" for column in to_column_names(COMPONENTS)
)

TABLE_SCHEMAS = {
    "txn_messages": MESSAGE_SCHEMA,
    "batch_offsets": (
        "batch_id bigint, partition_id bigint, start_offset bigint, end_offset bigint,"
        " started_at timestamp_ntz, committed_at timestamp_ntz"
    ),
    "fraud_alerts": _DOCUMENT_SCHEMA,
    "clean_txns": _DOCUMENT_SCHEMA,
    "csv_lines": "line_id bigint, file_name string, line_no bigint, line_text string",
    "txn_history": f"row_id bigint, {FIELD_SCHEMA}",
    "raw_txns": (
        f"raw_id bigint, transaction_id string, event_time timestamp_ntz, {_COMPONENT_SCHEMA},"
        " amount double, is_fraud int"
    ),
    "saved_models": "model_name string, model_kind string, intercept double",
    "model_features": (
        "model_name string, feature_no bigint, feature_name string, fill_value double,"
        " center double, spread double, weight double"
    ),
    "model_nodes": (
        "model_name string, tree_no bigint, node_no bigint, is_leaf boolean, feature_name string,"
        " threshold double, left_no bigint, right_no bigint, leaf_value double"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its declared schema from ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer with dictionary encoding disabled for double and binary columns.

    Their values rarely repeat, and attempting dictionary encoding doubles the write time.
    """
    high_cardinality_columns = [
        name for name, dtype in df.dtypes if dtype in ("double", "binary")
    ]
    return df.write.options(
        **{
            f"parquet.enable.dictionary#{name}": False
            for name in high_cardinality_columns
        }
    )


def write_table(df: DataFrame, folder: Folder) -> DataFrame:
    """Write a new table and read it back. Fails if the folder exists."""
    parquet_writer(df).parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


class Batch(NamedTuple):
    """Idempotency key for an append: a streaming micro-batch or the single batch of a job run."""

    run_id: str
    batch_id: int = 0

    @property
    def path(self) -> str:
        return f"run_id={self.run_id}/batch_id={self.batch_id}"


class BatchTable:
    """An append-only table with idempotent batch writes.

    A ``TableSet`` may partition the table's batches into ``day=<date>`` folders.
    """

    def __init__(self, folder: Folder, schema: str):
        self.folder = folder.create()
        self.schema = schema

    def append(self, df: DataFrame, batch: Batch) -> bool:
        """Append a batch. Return False without writing if the batch already exists."""
        return _write_if_absent(df, self.folder / batch.path)

    def holds(self, batch: Batch) -> bool:
        return (self.folder / batch.path).exists()

    def read(self, since: date | None = None) -> DataFrame:
        """Read the table's data columns, followed by ``run_id`` and ``batch_id``.

        If ``since`` is given, only partitions from that day onward are listed.
        """
        schema = f"{self.schema}, run_id string, batch_id bigint"
        folders = [self.folder]
        if since:
            folders = [
                self.folder / name
                for name in self.folder.names()
                if name >= f"day={since}"
            ]
        if not folders:
            return create_local_frame(self.folder.spark, [], schema)
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*map(str, folders)).drop("day")

    def read_batch(self, batch: Batch, day_partition: str = "") -> DataFrame:
        """Read the data columns of one batch without listing other batches."""
        spark = self.folder.spark
        batch_dir = self.folder / day_partition / batch.path
        if not batch_dir.exists():
            return create_local_frame(spark, [], self.schema)
        return spark.read.schema(self.schema).parquet(batch_dir.path)


class TableSet:
    """Batch tables that share a folder and are written together in a single pass.

    The ``destination`` column routes each row to its table.
    """

    def __init__(self, folder: Folder, schemas: Mapping[str, str]):
        self.folder = folder
        self.tables = {
            name: BatchTable(folder / name, schema) for name, schema in schemas.items()
        }

    def fill(self, df: DataFrame) -> None:
        """Write a single batch. Fails if any table has rows, to prevent duplicates on a rerun."""
        if any(table.folder.names() for table in self.tables.values()):
            raise FileExistsError(f"the tables in {self.folder} are not empty")
        self.append(df, Batch(str(uuid.uuid4())))

    def append(self, df: DataFrame, batch: Batch, day: date | None = None) -> bool:
        """Append a batch, optionally to a ``day`` partition. Return False if it already exists.

        One atomic rename commits the data for all tables. If a run fails while moving partitions
        into their tables, the retry moves the rest of the committed data. A row therefore cannot
        end up in two tables or days, even if the retry would have routed it differently.
        """
        commit_dir = self._decided(batch)
        if day:
            is_new = _write_if_absent(
                df.withColumn("day", lit(day)), commit_dir, "day", "destination"
            )
        else:
            is_new = _write_if_absent(df, commit_dir, "destination")
        for day_partition in self.days_of(batch) if day else [""]:
            for partition in (commit_dir / day_partition).names():
                table = self.tables[partition.removeprefix("destination=")]
                (commit_dir / day_partition / partition).move_to(
                    table.folder / day_partition / batch.path
                )
        return is_new

    def days_of(self, batch: Batch) -> list[str]:
        """Return the batch's day partition name in a list, which is empty if it had no rows."""
        return self._decided(batch).names()

    def read(self, name: str, since: date | None = None) -> DataFrame:
        return self.tables[name].read(since)

    def _decided(self, batch: Batch) -> Folder:
        return (
            self.folder
            / "_batches"
            / (batch.batch_id // _BATCHES_PER_FOLDER)
            / batch.path
        )


class VersionedTable:
    """A table stored as full snapshots. Writes never affect readers of earlier versions."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def version(self) -> int:
        """Return the current version (starting at 1), or 0 before the first write."""
        return max((int(name) for name in self.folder.names()), default=0)

    def read(self) -> DataFrame:
        return self.folder.spark.read.parquet((self.folder / self.version()).path)

    def replace(self, df: DataFrame) -> DataFrame:
        """Write the next version and read it back."""
        target = self.folder / (self.version() + 1)
        with target.staged() as staging_dir:
            parquet_writer(df).parquet(staging_dir.path)
        return self.folder.spark.read.schema(df.schema).parquet(target.path)


def _write_if_absent(df: DataFrame, target: Folder, *partition_by: str) -> bool:
    if target.exists():
        # Force evaluation: a stream commits its state only when the replayed rows are computed.
        df.write.format("noop").mode("append").save()
        return False
    with target.staged() as staging_dir:
        parquet_writer(df).parquet(staging_dir.path, partitionBy=list(partition_by))
    return True
