"""Output stores for scoring decisions."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, md5

from cardsieve.folders import Folder
from cardsieve.functions.times import (
    day,
    timestamp_ntz_literal,
    ntz_to_timestamp,
    utc_now,
)
from cardsieve.operators.documents import STORES, union_stores
from cardsieve.operators.joins import lookup_join
from cardsieve.sources.tables import Batch, TableSet

_POSITION_SCHEMA = "msg_id bigint, partition_id bigint, msg_offset bigint"
_DECISION_SCHEMA = (
    f"{_POSITION_SCHEMA}, transaction_id string, is_fraud int, model string, fraud_prob double, flagged int,"
    " risk_level string, scored_at timestamp_ntz"
)
DEAD_LETTER_SCHEMA = (
    f"{_POSITION_SCHEMA}, fault string, bad_field string, payload binary"
)


@dataclass(frozen=True)
class Connector:
    """An external sink accessed through a Spark data source. It should upsert rows by ``_id``."""

    format: str
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def mongodb(cls, uri: str, database: str, collection: str) -> "Connector":
        """Create a MongoDB collection sink. Requires the MongoDB Spark connector on the classpath."""
        connection_options = {
            "connection.uri": uri,
            "database": database,
            "collection": collection,
        }
        return cls(
            "mongodb",
            connection_options | {"operationType": "replace", "upsertDocument": "true"},
        )

    def write(self, df: DataFrame) -> None:
        df.write.format(self.format).options(**self.options).mode("append").save()


class DecisionStores(TableSet):
    """Scorer output tables. Each message is routed to ``alerts``, ``clean`` or ``dead_letter``.

    ``alerts_folder`` is a copy of the alerts for consumers without access to the stores.
    ``extra_schema`` declares additional decision columns. ``mirrors`` maps ``alerts`` or
    ``clean`` to an external sink that receives one document per decision.
    """

    def __init__(
        self,
        folder: Folder,
        extra_schema: str = "",
        mirrors: Mapping[str, Connector] | None = None,
    ):
        self.mirrors = mirrors or {}
        decision_schema = (
            f"{_DECISION_SCHEMA}, {extra_schema}" if extra_schema else _DECISION_SCHEMA
        )
        super().__init__(
            folder,
            {
                "alerts": decision_schema,
                "clean": decision_schema,
                "alerts_folder": decision_schema,
                "dead_letter": DEAD_LETTER_SCHEMA,
            },
        )

    def append(self, df: DataFrame, batch: Batch, day: date | None = None) -> bool:
        """Idempotently append a batch to the ``day`` partition (default: today), then mirror it.

        Document IDs are derived from the stored row's location, so retries create no duplicates.
        """
        is_new = super().append(df, batch, day or utc_now().date())
        for name, mirror in self.mirrors.items():
            stored = self.tables[name].read_batch(batch, *self.days_of(batch))
            if stored.inputFiles():
                mirror.write(_to_documents(stored))
        return is_new

    def decisions(self, since: date | None = None) -> DataFrame:
        """Union ``alerts`` and ``clean`` from ``since`` onward; ``store`` identifies the source."""
        return union_stores(self.read("alerts", since), self.read("clean", since))

    def counts_since(self, since: datetime) -> dict[str, int]:
        """Count rows per store from ``since`` onward, without listing earlier day partitions."""
        recent = self.decisions(since.date()).filter(
            col("scored_at") >= timestamp_ntz_literal(since)
        )
        return dict.fromkeys(STORES, 0) | dict(
            recent.groupBy("store").count().collect()
        )


class AlertsFolder:
    """A Parquet table of alerts, partitioned by day. Backfills append many logged batches per run."""

    SCHEMA = (
        "msg_id bigint, batch_id bigint, transaction_id string, fraud_prob double, flagged int,"
        " scored_at timestamp_ntz"
    )

    def __init__(self, folder: Folder):
        self.folder = folder.create()

    def append(self, alerts: DataFrame) -> None:
        """Append complete batches of alerts, skipping batches that were already written.

        Each run is committed with one atomic rename, so the folder never contains a partial batch.
        """
        stored = self.read()
        existing_batch_ids = stored.select("batch_id").distinct()
        new_alerts = lookup_join(
            alerts, existing_batch_ids, "batch_id", "msg_id", how="anti"
        )
        with_day = new_alerts.select(
            *stored.columns, day("scored_at").alias("scored_day")
        )
        with (self.folder / f"run_id={uuid.uuid4()}").staged() as staging_dir:
            writer = with_day.hint("rebalance", "scored_day").write.partitionBy(
                "scored_day"
            )
            writer.parquet(staging_dir.path)

    def read(self) -> DataFrame:
        stored = self.folder.spark.read.schema(self.SCHEMA).parquet(self.folder.path)
        return stored.drop("run_id", "scored_day")


def _to_documents(stored: DataFrame) -> DataFrame:
    return stored.select(
        md5(concat_ws("#", "_metadata.file_name", "_metadata.row_index")).alias("_id"),
        "transaction_id",
        "fraud_prob",
        ntz_to_timestamp("scored_at").alias("scored_at"),
    )
