"""Helpers for running checkpointed ``foreachBatch`` streaming queries."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cardsieve.folders import Folder
from cardsieve.session import is_local, temporary_settings
from cardsieve.sources.tables import Batch

TRIGGER_SECONDS = 10

# For state that grows with data volume and must be kept off the executor heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, Batch], object],
    checkpoint: Folder,
    interval: float | None = TRIGGER_SECONDS,
    settings: dict[str, str] | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that passes a micro-batch to ``write_batch`` every ``interval`` seconds.

    If ``interval`` is None, the query processes all available input and stops. A batch is committed
    only after ``write_batch`` returns, so after a failure it is replayed with the same batch key.
    For an aggregate, ``write_batch`` receives only the rows updated by the batch.

    ``state_partitions`` cannot change once the checkpoint is created. It defaults to the session's
    shuffle partitions, or to one per core in a local session where that is unset.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query id is stored in the checkpoint, so it survives restarts and distinguishes this
        # query's batch 0 from that of a new query writing to the same tables.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch_df, Batch(query_id, batch_id))

    trigger = (
        {"availableNow": True}
        if interval is None
        else {"processingTime": f"{round(interval * 1000)} milliseconds"}
    )
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .trigger(**trigger)
    )
    spark = stream_df.sparkSession
    partitions_key = "spark.sql.shuffle.partitions"
    defaults = dict(settings or {})
    # A cluster's current core count is a poor basis for sizing a long-running query.
    if is_local(spark):
        defaults[partitions_key] = str(spark.sparkContext.defaultParallelism)
    overrides = {partitions_key: str(state_partitions)} if state_partitions else {}
    with temporary_settings(spark, defaults, overrides):
        return writer.option("checkpointLocation", checkpoint.path).start()


def run_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, Batch], object],
    checkpoint: Folder,
    settings: dict[str, str] | None = None,
) -> None:
    """Process all available input and wait for the query to terminate."""
    start_stream(stream_df, write_batch, checkpoint, None, settings).awaitTermination()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate, failing fast if any of them fails."""
    while queries:
        queries = [query for query in queries if not query.awaitTermination(1)]


def wait_until_idle(query: StreamingQuery) -> None:
    """Block until a running query has processed all currently available input."""
    # The first call may return because of a source poll that started before this function did.
    query.processAllAvailable()
    query.processAllAvailable()


@contextmanager
def running(query: StreamingQuery) -> Iterator[None]:
    """Stop the query on exit, after it catches up or immediately if the block raises."""
    try:
        yield
        wait_until_idle(query)
    finally:
        query.stop()
