"""Decision store maintenance jobs: counts, merges, rewrites, reconciliation and alert triage."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
)

from cardsieve.audits.delivery import reconcile
from cardsieve.functions import decisions
from cardsieve.functions.decisions import ALERT_THRESHOLD
from cardsieve.functions.times import day, timestamp_ntz_literal, start_of_day
from cardsieve.operators import metrics
from cardsieve.operators.documents import (
    STORES,
    get_latest_documents,
    get_latest_event_values,
    running_counts,
    get_top_alerts,
    upsert_decisions,
)
from cardsieve.operators.joins import lookup_join
from cardsieve.plans import inputs
from cardsieve.sources.messages import parse_valid_events, with_unvalidated_id
from cardsieve.sources.stores import AlertsFolder
from cardsieve.sources.tables import (
    TABLE_SCHEMAS,
    TableSet,
    VersionedTable,
    read_table,
    write_table,
)
from cardsieve.workspace import checkpoint, new_temp_folder, resolve_output_folder

# The [start, end) time ranges of two backfill runs. They overlap by two days.
BACKFILL_PERIODS = (
    (datetime.min, datetime(2025, 5, 13)),
    (datetime(2025, 5, 11), datetime.max),
)


def store_today_counts(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Count documents per store, today (UTC) and in total; ``now`` defaults to the last write."""
    documents = inputs.documents(spark, data_dir)
    now = now or documents.selectExpr("max(scored_at)").first()[0]
    day_start = start_of_day(timestamp_ntz_literal(now))

    def build_store_counts(store: str) -> Column:
        in_store = col("store") == store
        return struct(
            lit(store).alias("store"),
            day_start.alias("since"),
            count_if(in_store & (col("scored_at") >= day_start)).alias("today_count"),
            count_if(in_store).alias("total_count"),
        )

    return documents.agg(array(*map(build_store_counts, STORES)).alias("rows")).select(
        inline("rows")
    )


def store_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of documents added by each write and each store's daily running total."""
    return running_counts(inputs.documents(spark, data_dir))


def store_merge_latest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge both stores into a central table, keeping the latest decision per transaction id."""
    target = VersionedTable(resolve_output_folder(spark, out_dir, "central"))
    return target.replace(get_latest_documents(inputs.documents(spark, data_dir)))


def store_upsert_rescored(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scored_at: datetime = inputs.DEFAULT_RUN_TIME,
) -> DataFrame:
    """Rescore each transaction's latest event with the forest and upsert into the decisions table.

    A new target is initialised with the latest stored document per transaction id. Rows without
    an id are written to separate tables.
    """
    out = resolve_output_folder(spark, out_dir, "upsert")
    target = VersionedTable(out / "decisions")
    has_id = isnotnull("transaction_id")
    if not target.version():
        documents = inputs.documents(spark, data_dir)
        VersionedTable(out / "documents_without_id").replace(documents.filter(~has_id))
        target.replace(get_latest_documents(documents.filter(has_id)))

    scored = inputs.load_scored_events(spark, data_dir, fraud_prob="forest")
    rescored = write_table(
        scored.select("msg_id", "transaction_id", "fraud_prob"),
        new_temp_folder(spark, "rescored"),
    )
    VersionedTable(out / "events_without_id").replace(rescored.filter(~has_id))
    updates = get_latest_event_values(rescored, "fraud_prob").withColumns(
        {"store": decisions.store(), "scored_at": timestamp_ntz_literal(scored_at)}
    )
    return target.replace(upsert_decisions(target.read(), updates))


def store_change_threshold(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    threshold: float = ALERT_THRESHOLD,
) -> DataFrame:
    """Rewrite both stores using the given alert threshold, without rescoring."""
    schema = f"{TABLE_SCHEMAS['fraud_alerts']}, store string, moved boolean"
    stores = TableSet(
        resolve_output_folder(spark, out_dir, "stores"),
        {"alerts": schema, "clean": schema},
    )
    new_store = decisions.store(threshold=threshold)
    changes = {
        "moved": col("store") != new_store,
        "store": new_store,
        "destination": new_store,
    }
    stores.fill(inputs.documents(spark, data_dir).withColumns(changes))
    return stores.read("alerts").union(stores.read("clean")).drop("run_id", "batch_id")


def store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transaction ids that are lost, duplicated, in both stores, or never consumed."""
    batched = inputs.join_batch_offsets(
        inputs.events(spark, data_dir), data_dir, "transaction_id"
    )
    return reconcile(
        batched.filter("committed_at IS NOT NULL"), inputs.documents(spark, data_dir)
    )


def stored_decision_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics from each transaction's latest stored decision and latest label."""
    documents = inputs.documents(spark, data_dir)
    latest_decisions = get_latest_documents(
        documents.filter("transaction_id IS NOT NULL")
    )
    labels = get_latest_event_values(
        inputs.events(spark, data_dir).filter("is_fraud IS NOT NULL"), "is_fraud"
    )
    return (
        latest_decisions.join(labels, "transaction_id", "left")
        .groupBy(day("scored_at").alias("scored_day"))
        .agg(
            *metrics.confusion_counts((col("store") == "alerts").cast("int")),
            count_if(isnull("is_fraud")).alias("unlabelled"),
        )
        .transform(metrics.with_measures, "precision", "recall")
    )


def alert_triage_queue(
    spark: SparkSession, data_dir: str, per_day: int = 10
) -> DataFrame:
    """Return each day's highest-scoring alerts, one per transaction id, with the latest amount."""
    queue = checkpoint(
        get_top_alerts(read_table(spark, data_dir, "fraud_alerts"), per_day)
    )
    # Filter on the unvalidated id first, so only messages for queued alerts are fully parsed.
    messages = with_unvalidated_id(read_table(spark, data_dir, "txn_messages"))
    queued_ids = queue.select("transaction_id").distinct()
    matched_messages = lookup_join(
        messages, queued_ids, "transaction_id", "msg_id", how="semi"
    )
    amounts = get_latest_event_values(
        parse_valid_events(matched_messages.drop("transaction_id")), "amount"
    )
    return queue.join(amounts, "transaction_id", "left").select(
        *queue.columns, "amount"
    )


def alerts_folder_append(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    periods: tuple[tuple[datetime, datetime], ...] = BACKFILL_PERIODS,
) -> DataFrame:
    """Backfill an alerts folder from the logged batches, in one run per period.

    Appends are idempotent: batches written by an earlier run are skipped. A batch's timestamp is
    its earliest ``started_at``.
    """
    scored = inputs.load_scored_events(spark, data_dir, fraud_prob="forest")
    flagged = scored.filter(decisions.flagged() == 1)
    batched = inputs.join_batch_offsets(
        flagged, data_dir, "msg_id", "transaction_id", "fraud_prob"
    )
    offset_log = read_table(spark, data_dir, "batch_offsets")
    batch_times = offset_log.groupBy("batch_id").agg(
        F.min("started_at").alias("scored_at")
    )
    timestamped = lookup_join(batched, batch_times, "batch_id", "msg_id")
    alerts = checkpoint(timestamped.withColumn("flagged", lit(1)))

    folder = AlertsFolder(resolve_output_folder(spark, out_dir, "alerts"))
    scored_at = col("scored_at")
    for start, end in periods:
        in_period = (scored_at >= timestamp_ntz_literal(start)) & (
            scored_at < timestamp_ntz_literal(end)
        )
        folder.append(alerts.filter(in_period))
    return folder.read()
