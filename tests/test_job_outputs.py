"""Tests for job output files and rerun behaviour."""

import re

import pyarrow.compute as pc
import pytest

from cardsieve.plans import evaluation, features, scoring, stores
from tests.builders import read_sample, write_data_folder
from tests.compare import collect_rows


def test_merge_is_idempotent(spark, tiny_data, folder):
    first_df, second_df = (
        stores.store_merge_latest(spark, tiny_data, folder.path) for _ in range(2)
    )
    assert collect_rows(first_df) == collect_rows(second_df)


def test_repeated_upsert_preserves_decisions(spark, tiny_data, folder):
    first_df, second_df = (
        stores.store_upsert_rescored(spark, tiny_data, folder.path) for _ in range(2)
    )
    decision_columns = ("transaction_id", "fraud_prob", "store", "scored_at")
    assert collect_rows(first_df, *decision_columns) == collect_rows(
        second_df, *decision_columns
    )
    assert second_df.where("outcome IN ('inserted', 'moved')").isEmpty()


def test_store_rewrite_rejects_non_empty_output_directory(spark, tiny_data, folder):
    stores.store_change_threshold(spark, tiny_data, folder.path)
    with pytest.raises(FileExistsError, match="not empty"):
        stores.store_change_threshold(spark, tiny_data, folder.path, threshold=0.9)


def test_unlabelled_history_rows_are_quarantined(spark, tiny_data, folder):
    labelled_df = features.clean_training_table(spark, tiny_data, folder.path)
    unlabelled_df = spark.read.parquet((folder / "unlabelled").path)
    assert labelled_df.count() + unlabelled_df.count() == len(
        read_sample(tiny_data, "txn_history")
    )


def test_batch_stats_logs_one_line_per_batch_with_four_decimals(
    spark, tiny_data, folder
):
    stats_df = scoring.batch_stats(spark, tiny_data, folder.path)
    lines = collect_rows(spark.read.text((folder / "log").path))
    assert len(lines) == stats_df.count()
    assert all(
        re.search(r"mean_prob=\d\.\d{4} max_prob=\d\.\d{4}$", line) for (line,) in lines
    )


def test_classification_report_is_also_written_as_text(spark, tiny_data, folder):
    report_df = evaluation.classification_report(spark, tiny_data, folder.path)
    text = spark.read.text((folder / "report").path, wholetext=True).first().value
    assert all(f"{f1:.4f}" in text for (f1,) in collect_rows(report_df, "f1"))


def test_ensemble_mean_falls_back_to_only_deployed_model(spark, tiny_data, tmp_path):
    non_forest_models = read_sample(tiny_data, "saved_models").filter(
        pc.field("model_name") != "forest"
    )
    data_dir = write_data_folder(tmp_path, tiny_data, saved_models=non_forest_models)
    scored = scoring.score_ensemble_mean(spark, data_dir).toPandas()
    assert (
        scored.forest_prob.isna().all()
        and (scored.fraud_prob == scored.boosted_prob).all()
    )
