"""Batch scoring jobs that apply saved models to event and history tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, format_string, lit, size, zeroifnull, zip_with

from cardsieve.functions.columns import double_array
from cardsieve.functions.decisions import decision_columns, flagged, risk_level
from cardsieve.functions.numbers import filled, row_mean, count_missing, sigmoid
from cardsieve.functions.times import day, timestamp_ntz_literal
from cardsieve.models.explaining import get_top_reasons
from cardsieve.models.registry import MODEL_PREFERENCE, ModelFolder
from cardsieve.models.scoring import rescale_per_batch, with_scores
from cardsieve.operators import metrics
from cardsieve.plans import inputs
from cardsieve.schema import to_column_names
from cardsieve.sources.messages import parse_valid_events, extract_raw_features
from cardsieve.sources.tables import read_table, write_table
from cardsieve.workspace import (
    new_temp_folder,
    resolve_output_folder,
    resolve_output_table,
)


def score_history_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scored_at: datetime = inputs.DEFAULT_RUN_TIME,
) -> DataFrame:
    """Backfill scores for all history rows with the forest model and write the scored table."""
    forest = inputs.get_model_folder(spark, data_dir).load("forest")
    scored_df = with_scores(
        read_table(spark, data_dir, "txn_history"), fraud_prob=forest
    )
    output_df = scored_df.select(
        "row_id",
        *decision_columns(),
        timestamp_ntz_literal(scored_at).alias("scored_at"),
    )
    return write_table(output_df, resolve_output_table(spark, out_dir, "scored"))


def score_with_first_deployed(messages_df: DataFrame, models: ModelFolder) -> DataFrame:
    """Score all events with the forest model, falling back to the boosted model if it is absent."""
    model = models.deployed()[0]
    return inputs.score_events(messages_df, fraud_prob=model).select(
        "msg_id",
        "transaction_id",
        lit(model.name).alias("model_name"),
        "fraud_prob",
        flagged().alias("flagged"),
    )


def explain_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the top three contributing features of each forest model alert for analyst review."""
    forest = inputs.get_model_folder(spark, data_dir).load("forest")
    scored_df = inputs.score_events(
        read_table(spark, data_dir, "txn_messages"), fraud_prob=forest
    )
    alerts_df = scored_df.filter(flagged() == 1).select(
        "msg_id", "transaction_id", "fraud_prob", *to_column_names(forest.feature_names)
    )
    reasons_df = get_top_reasons(alerts_df, forest, "msg_id")
    output_df = reasons_df.selectExpr(
        "msg_id", "reason_rank", "* EXCEPT (msg_id, reason_rank)"
    )
    return write_table(output_df, resolve_output_table(spark, out_dir, "reasons"))


def score_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all events with the saved logistic model and include the log-odds."""
    model = inputs.get_model_folder(spark, data_dir).load("logistic")
    return (
        parse_valid_events(
            read_table(spark, data_dir, "txn_messages"),
            model.feature_names,
            clean=False,
        )
        .select("msg_id", "transaction_id", model.margin().alias("log_odds"))
        .withColumn("fraud_prob", sigmoid("log_odds"))
        .withColumn("flagged", flagged())
    )


def score_ensemble_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the forest and boosted model scores for each event and assign a risk level.

    If only one of the models is deployed, its score is used directly.
    """
    models = {
        f"{m.name}_prob": m for m in inputs.get_model_folder(spark, data_dir).deployed()
    }
    score_columns = [f"{name}_prob" for name in MODEL_PREFERENCE]
    null_scores = {
        column: lit(None).cast("double")
        for column in score_columns
        if column not in models
    }
    return (
        inputs.score_events(read_table(spark, data_dir, "txn_messages"), **models)
        .withColumns(null_scores | {"fraud_prob": row_mean(models)})
        .select("msg_id", "transaction_id", *score_columns, *decision_columns())
    )


def score_minmax_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the booster's raw scores per logged batch, as it outputs no probabilities."""
    scored_df = inputs.load_scored_events(spark, data_dir, raw_score="booster")
    batched_df = inputs.join_batch_offsets(scored_df, data_dir, "msg_id", "raw_score")
    raw_scores_df = write_table(
        batched_df.select("msg_id", "batch_id", "raw_score"),
        new_temp_folder(spark, "raw"),
    )
    return rescale_per_batch(raw_scores_df, "raw_score", "batch_id").withColumn(
        "flagged", flagged()
    )


def align_model_features(
    spark: SparkSession, data_dir: str, name: str = "challenger"
) -> DataFrame:
    """Build each event's input vector using a saved model's feature order and imputation values."""
    model = inputs.get_model_folder(spark, data_dir).load(name)
    fill_values = double_array(feature.fill for feature in model.features)
    raw_features_df = extract_raw_features(
        read_table(spark, data_dir, "txn_messages"), model.feature_names
    )
    return raw_features_df.select(
        "msg_id",
        zip_with("sent", fill_values, filled).alias("features"),
        size(F.filter("sent", lambda value: value.isNull())).alias("absent_count"),
        count_missing("sent").alias("filled_count"),
    )


def risk_level_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate event and fraud counts, total amount and mean score by day and risk level.

    Scores and risk levels come from the forest model.
    """
    return (
        inputs.load_scored_events(spark, data_dir, fraud_prob="forest")
        .groupBy(day("sent_at").alias("sent_day"), risk_level().alias("risk_level"))
        .agg(
            *metrics.label_counts(),
            zeroifnull(F.sum("amount")).alias("amount_sum"),
            avg("fraud_prob").alias("mean_prob"),
        )
    )


def batch_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the forest model's scoring statistics and a log line for each logged micro-batch."""
    output_folder = resolve_output_folder(spark, out_dir, "batch-stats")
    scored_df = inputs.load_scored_events(spark, data_dir, fraud_prob="forest")
    batched_df = inputs.join_batch_offsets(scored_df, data_dir, "fraud_prob")
    grouped_by_batch = batched_df.select("batch_id", *decision_columns()).groupBy(
        "batch_id"
    )
    stats_df = write_table(
        grouped_by_batch.agg(*metrics.decision_statistics()),
        output_folder / "statistics",
    )
    log_format = "batch %d: total=%d fraud=%d clean=%d mean_prob=%.4f max_prob=%.4f"
    stats_df.select(format_string(log_format, *stats_df.columns)).write.text(
        (output_folder / "log").path
    )
    return stats_df
