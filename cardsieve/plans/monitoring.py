"""Monitoring jobs: feature, score and schema drift, latency and consumer lag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, lit

from cardsieve.audits import delivery, payloads
from cardsieve.functions.decisions import flagged
from cardsieve.functions.times import day, week_start
from cardsieve.models.scoring import get_feature_names, with_scores
from cardsieve.operators import drift
from cardsieve.operators.frames import create_local_frame
from cardsieve.plans import inputs
from cardsieve.sources.tables import read_table


def feature_drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each predictor's weekly population stability index (PSI) against the history."""
    baseline = drift.FeatureBaseline.fit(read_table(spark, data_dir, "txn_history"))
    events_df = inputs.events(spark, data_dir).filter("sent_at IS NOT NULL")
    return baseline.compare(
        events_df.withColumn("week_start", week_start("sent_at")), ["week_start"]
    )


def score_drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily PSI of the forest model's scores, using the history as the baseline."""
    forest = inputs.get_model_folder(spark, data_dir).load("forest")
    bin_no = drift.probability_bin("fraud_prob")
    bin_sizes = drift.bin_sizes("bin_no")
    scored_history_df = with_scores(
        read_table(spark, data_dir, "txn_history"), fraud_prob=forest
    )
    baseline = lit(
        scored_history_df.withColumn("bin_no", bin_no).select(bin_sizes).first()[0]
    )

    messages_df = read_table(spark, data_dir, "txn_messages").filter(
        "sent_at IS NOT NULL"
    )
    daily_df = (
        inputs.score_events(messages_df, fraud_prob=forest)
        .withColumn("bin_no", bin_no)
        .groupBy(day("sent_at").alias("sent_day"))
        .agg(
            count("*").alias("event_count"),
            avg("fraud_prob").alias("mean_prob"),
            avg(flagged()).alias("alert_rate"),
            bin_sizes.alias("sizes"),
        )
    )
    return daily_df.withColumn(
        "psi", drift.population_stability_index("sizes", baseline)
    ).drop("sizes")


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added keys, missing keys and JSON type changes in message payloads per day."""
    return payloads.keys_by_day(read_table(spark, data_dir, "txn_messages"))


def model_feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that supply each feature of each saved model, as a pre-deployment check."""
    models = inputs.get_model_folder(spark, data_dir).load_all()
    features_df = create_local_frame(
        spark,
        [
            (m.name, index, name)
            for m in models
            for index, name in enumerate(m.feature_names)
        ],
        "model_name string, feature_no bigint, feature_name string",
    )
    messages_df = read_table(spark, data_dir, "txn_messages")
    coverage_df = payloads.feature_coverage(messages_df, get_feature_names(*models))
    return features_df.join(coverage_df, "feature_name").select(
        *features_df.columns, *coverage_df.columns[1:]
    )


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily P50, P95 and P99 latency from transaction send to stored decision."""
    events_df = inputs.events(spark, data_dir)
    documents_df = inputs.documents(spark, data_dir)
    return delivery.latency_by_day(events_df, documents_df)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pending and skipped messages per partition for a stopped scorer."""
    messages_df = read_table(spark, data_dir, "txn_messages")
    return delivery.lag_by_partition(
        messages_df, read_table(spark, data_dir, "batch_offsets")
    )
