"""Shared helpers for loading job inputs from a data folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cardsieve.folders import Folder
from cardsieve.functions.numbers import clean_columns
from cardsieve.models.registry import ModelFolder
from cardsieve.models.scoring import Model, get_feature_names, with_scores
from cardsieve.operators.documents import union_stores
from cardsieve.operators.joins import join_offset_ranges
from cardsieve.schema import PREDICTOR_COLUMNS
from cardsieve.sources.messages import parse_valid_events
from cardsieve.sources.tables import read_table

# Jobs that timestamp their rows take the time as a parameter so that reruns are deterministic.
DEFAULT_RUN_TIME = datetime(2025, 5, 19)


def get_model_folder(spark: SparkSession, data_dir: str) -> ModelFolder:
    return ModelFolder(Folder(spark, data_dir))


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``row_id``, predictors and label from the history, with missing values as null."""
    return read_table(spark, data_dir, "txn_history").select(
        "row_id", *clean_columns([*PREDICTOR_COLUMNS, "is_fraud"])
    )


def read_labelled_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled history rows. Predictors may still be NaN or infinite."""
    labelled_df = read_table(spark, data_dir, "txn_history").filter(
        "is_fraud IN (0, 1)"
    )
    return labelled_df.select("row_id", *PREDICTOR_COLUMNS, "is_fraud")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_valid_events(read_table(spark, data_dir, "txn_messages"))


def score_events(messages_df: DataFrame, **models: Model) -> DataFrame:
    """Parse valid events and add one score column per model, named after its keyword argument."""
    return with_scores(
        parse_valid_events(messages_df, get_feature_names(*models.values())), **models
    )


def load_scored_events(
    spark: SparkSession, data_dir: str, **model_names: str
) -> DataFrame:
    """Load and score all events. ``model_names`` maps each score column to a saved model name."""
    model_folder = get_model_folder(spark, data_dir)
    models = dict(zip(model_names, model_folder.require(list(model_names.values()))))
    return score_events(read_table(spark, data_dir, "txn_messages"), **models)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    alerts_df = read_table(spark, data_dir, "fraud_alerts")
    return union_stores(alerts_df, read_table(spark, data_dir, "clean_txns"))


def join_batch_offsets(df: DataFrame, data_dir: str, *columns: str) -> DataFrame:
    """Join the selected message ``columns`` to logged offset ranges, dropping unmatched rows."""
    ranges_df = read_table(df.sparkSession, data_dir, "batch_offsets")
    joined_df = join_offset_ranges(
        df.select("partition_id", "msg_offset", *columns), ranges_df
    )
    return joined_df.filter("batch_id IS NOT NULL")
