"""Streaming ingestion and validation of incoming CSV files and messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from cardsieve.folders import Folder
from cardsieve.functions.columns import ColumnOrName
from cardsieve.functions.numbers import count_missing
from cardsieve.schema import PREDICTOR_COLUMNS
from cardsieve.sources.exports import ExportTables, number_lines, scan_files
from cardsieve.sources.messages import parse_messages
from cardsieve.sources.tables import Batch, BatchTable
from cardsieve.sources.topics import UNLIMITED_FILE_AGE
from cardsieve.streaming.queries import TRIGGER_SECONDS, start_stream


def start_export_ingest(
    input_folder: Folder,
    tables: ExportTables,
    checkpoint: Folder,
    interval: float | None = TRIGGER_SECONDS,
) -> StreamingQuery:
    """Ingest each new CSV file under a folder once. Files must be added by atomic rename."""
    file_stream = scan_files(
        input_folder.create(), streaming=True, maxFileAge=UNLIMITED_FILE_AGE
    )

    def load_batch(batch_df: DataFrame, batch: Batch) -> None:
        tables.load(number_lines(batch_df, ids=tables.folder / "_line_ids"), batch)

    return start_stream(file_stream, load_batch, checkpoint, interval)


def build_load_report(
    tables: ExportTables, group_by: ColumnOrName = "file_name"
) -> DataFrame:
    """Report valid, rejected, labelled, fraud and incomplete counts and total amount per file.

    ``group_by`` can be an expression on the file name, to aggregate several files together.
    """
    lines = tables.read("records").withColumn("table", lit("records"))
    for table in ("rejected", "headers"):
        table_df = tables.read(table).select("file_name", lit(table).alias("table"))
        lines = lines.unionByName(table_df, allowMissingColumns=True)
    is_record = col("table") == "records"
    has_missing_values = count_missing(array(*PREDICTOR_COLUMNS)) > 0
    return lines.groupBy(group_by).agg(
        count_if(is_record).alias("records"),
        count_if(col("table") == "rejected").alias("rejected"),
        count("is_fraud").alias("labelled"),
        count_if(col("is_fraud") == 1).alias("frauds"),
        count_if(is_record & has_missing_values).alias("incomplete"),
        zeroifnull(F.sum("amount")).alias("amount_sum"),
    )


def start_validator(
    messages: DataFrame,
    dead_letters: BatchTable,
    checkpoint: Folder,
    interval: float | None = TRIGGER_SECONDS,
) -> StreamingQuery:
    """Write invalid messages to the dead-letter table with their fault and payload."""
    invalid_df = parse_messages(messages).filter("fault IS NOT NULL")
    dead_letter_df = invalid_df.select(*messages.columns, "fault", "bad_field")
    return start_stream(dead_letter_df, dead_letters.append, checkpoint, interval)
