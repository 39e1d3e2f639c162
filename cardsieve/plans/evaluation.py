"""Jobs that evaluate saved models against labelled historical data and live traffic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when

from cardsieve.functions.decisions import flagged
from cardsieve.functions.identity import experiment_arm
from cardsieve.functions.numbers import row_mean
from cardsieve.functions.times import day
from cardsieve.models.scoring import SavedModel, get_feature_names, with_scores
from cardsieve.operators import metrics
from cardsieve.operators.drift import probability_bin
from cardsieve.operators.frames import create_local_frame, melt, with_slot_names
from cardsieve.plans import inputs
from cardsieve.sources.messages import parse_valid_events
from cardsieve.sources.tables import read_table
from cardsieve.workspace import resolve_output_table


def evaluate_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts and metrics for each probabilistic model on the labelled history."""
    models = _load_probabilistic_models(spark, data_dir)
    scored_df, score_cols = _score_with_models(
        inputs.read_labelled_history(spark, data_dir), models
    )
    metrics_df = metrics.with_measures(
        metrics.compare_decisions(scored_df, score_cols), "auc_hard"
    )
    feature_counts = [(model.name, len(model.features)) for model in models]
    feature_counts_df = create_local_frame(
        spark, feature_counts, "model_name string, feature_count int"
    )
    return feature_counts_df.join(metrics_df, "model_name")


def evaluate_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each deployed model with their averaging ensemble on labelled events."""
    deployed_models = inputs.get_model_folder(spark, data_dir).deployed()
    events_df = parse_valid_events(
        read_table(spark, data_dir, "txn_messages"), get_feature_names(*deployed_models)
    )
    scored_df, score_cols = _score_with_models(
        events_df.filter("is_fraud IS NOT NULL"), deployed_models
    )
    return metrics.compare_decisions(
        scored_df, score_cols | {"average": row_mean(score_cols.values())}
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of every saved model on the labelled history."""
    models = inputs.get_model_folder(spark, data_dir).load_all()
    scored_df, score_cols = _score_with_models(
        inputs.read_labelled_history(spark, data_dir), models
    )
    auc_df = metrics.exact_auc(
        melt(scored_df, score_cols.values(), ["is_fraud"]), "value", ["slot"]
    )
    model_auc_df = with_slot_names(auc_df, list(score_cols), "model_name").drop("slot")
    return model_auc_df.fillna(0, ["frauds", "non_frauds"])


def roc_auc_daily_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the boosted model's daily ROC AUC on labelled events, to within 0.005."""
    model = inputs.get_model_folder(spark, data_dir).load("boosted")
    messages_df = read_table(spark, data_dir, "txn_messages").filter(
        "sent_at IS NOT NULL"
    )
    labelled_df = parse_valid_events(messages_df, model.feature_names).filter(
        "is_fraud IS NOT NULL"
    )
    scored_df = with_scores(labelled_df, fraud_prob=model).withColumn(
        "sent_day", day("sent_at")
    )
    return metrics.binned_auc(scored_df, "fraud_prob", "sent_day")


def classification_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the forest model's per-class precision, recall and F1 on the labelled history.

    The report is also written as text under ``out_dir``.
    """
    confusion_df = _score_history_with_forest(spark, data_dir).agg(
        *metrics.confusion_counts(flagged())
    )
    report_df = metrics.class_report(confusion_df)
    rows = report_df.collect()
    text_df = create_local_frame(spark, [[metrics.format_report(rows)]], "value string")
    text_df.write.text(resolve_output_table(spark, out_dir, "report").path)
    return create_local_frame(spark, rows, report_df.schema.toDDL())


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forest model's precision, recall and false alarm rate in 1% threshold steps."""
    return metrics.sweep_thresholds(_score_history_with_forest(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's mean probability with the observed fraud rate in ten equal-width bins.

    Oversampling and class weights inflate probabilities, which shifts what the risk levels mean.
    """
    models = _load_probabilistic_models(spark, data_dir)
    scored_df, score_cols = _score_with_models(
        inputs.read_labelled_history(spark, data_dir), models
    )
    calibration_df = (
        melt(scored_df, score_cols.values(), ["is_fraud"])
        .groupBy("slot", probability_bin("value").alias("tenth"))
        .agg(
            count("*").alias("row_count"),
            avg("value").alias("mean_prob"),
            avg("is_fraud").alias("fraud_rate"),
        )
    )
    model_name = lit(list(score_cols))[col("slot")].alias("model_name")
    return calibration_df.select(model_name, "*").drop("slot")


def shadow_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise agreement between the live forest model and the challenger in shadow mode."""
    counts_df = (
        inputs.load_scored_events(spark, data_dir, live="forest", shadow="challenger")
        .groupBy(
            flagged("live").alias("live_flag"), flagged("shadow").alias("shadow_flag")
        )
        .agg(
            *metrics.label_counts(),
            avg(F.abs(col("live") - col("shadow"))).alias("mean_abs_diff"),
        )
    )
    flag_pairs_df = create_local_frame(
        spark, [(0, 0), (0, 1), (1, 0), (1, 1)], "live_flag int, shadow_flag int"
    )
    agreement_df = flag_pairs_df.join(counts_df, flag_pairs_df.columns, "left")
    return agreement_df.fillna(0, ["event_count", "labelled", "frauds"])


def ab_test_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign events by id to the forest (arm a) or challenger (arm b); compute per-arm metrics."""
    counts_df = (
        inputs.load_scored_events(spark, data_dir, a="forest", b="challenger")
        .withColumn("arm", experiment_arm("transaction_id"))
        .withColumn(
            "alert", when(col("arm") == "a", flagged("a")).otherwise(flagged("b"))
        )
        .groupBy("arm")
        .agg(
            count("*").alias("event_count"),
            F.sum("alert").alias("alert_count"),
            *metrics.confusion_counts("alert"),
        )
    )
    all_arms_df = create_local_frame(spark, [["a"], ["b"]], "arm string").join(
        counts_df, "arm", "left"
    )
    return metrics.with_measures(all_arms_df.fillna(0), "precision", "recall")


def _score_history_with_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    forest = inputs.get_model_folder(spark, data_dir).load("forest")
    return with_scores(inputs.read_labelled_history(spark, data_dir), fraud_prob=forest)


def _load_probabilistic_models(spark: SparkSession, data_dir: str) -> list[SavedModel]:
    models = inputs.get_model_folder(spark, data_dir).load_all()
    return [model for model in models if model.gives_probability]


def _score_with_models(
    df: DataFrame, models: list[SavedModel]
) -> tuple[DataFrame, dict[str, str]]:
    """Score with all models in one scan; return the result and its score columns by model name."""
    score_cols = {model.name: f"score_{index}" for index, model in enumerate(models)}
    return (
        with_scores(df, **{score_cols[model.name]: model for model in models}),
        score_cols,
    )
