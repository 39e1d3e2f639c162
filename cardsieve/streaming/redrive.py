"""Dead-letter redrive: repair and score recoverable messages, and dead-letter the rest again."""

from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from cardsieve.folders import Folder
from cardsieve.functions.decisions import ALERT_THRESHOLD
from cardsieve.models.scoring import Model
from cardsieve.sources.messages import repair_messages
from cardsieve.sources.stores import DecisionStores
from cardsieve.sources.tables import BatchTable
from cardsieve.sources.topics import UNLIMITED_FILE_AGE
from cardsieve.streaming.queries import start_stream
from cardsieve.streaming.scorer import StoreWriter, score_parsed

_POSITION_COLUMNS = ("msg_id", "partition_id", "msg_offset")
_REPAIR_COLUMN_TYPES = {
    "original_fault": "string",
    "converted_count": "int",
    "nulled_count": "int",
}


def get_redrive_stores(folder: Folder) -> DecisionStores:
    """Return stores with repair metadata columns; ``dead_letter`` holds unrecoverable messages."""
    return DecisionStores(
        folder, ", ".join(map(" ".join, _REPAIR_COLUMN_TYPES.items()))
    )


def start_redrive(
    dead_letters: BatchTable,
    model: Model,
    stores: DecisionStores,
    checkpoint: Folder,
    interval: float | None = None,
    threshold: float = ALERT_THRESHOLD,
) -> StreamingQuery:
    """Retry each dead-letter message once, writing to stores from ``get_redrive_stores``.

    The checkpoint tracks what has been retried, so later runs process only new dead letters.
    """
    reader = checkpoint.spark.readStream.schema(dead_letters.schema).option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    dead_letter_df = reader.parquet(dead_letters.folder.path, recursiveFileLookup=True)
    messages = dead_letter_df.select(
        *_POSITION_COLUMNS, col("fault").alias("original_fault"), "payload"
    )
    repaired_df = repair_messages(messages, model.feature_names)
    fault = when(~col("is_repaired"), col("original_fault"))
    parsed_df = repaired_df.withColumns(
        {"fault": fault, "bad_field": lit(None).cast("string")}
    )
    writer = StoreWriter(stores, threshold, rescale=not model.gives_probability)
    scored_df = score_parsed(
        parsed_df, model, [*_POSITION_COLUMNS, *_REPAIR_COLUMN_TYPES]
    )
    return start_stream(scored_df, writer, checkpoint, interval)
