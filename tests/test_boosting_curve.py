import pytest

from cardsieve.models import booster
from cardsieve.models.booster import BoosterSettings, fit_booster
from tests.builders import make_synthetic_history


@pytest.fixture
def tasks_per_pass(monkeypatch):
    """Record the number of tasks in each pass over the training rows."""
    task_counts = []
    original_from_total = booster._from_total

    def record_task_count(sums_rdd, *args):
        task_counts.append(sums_rdd.getNumPartitions())
        return original_from_total(sums_rdd, *args)

    monkeypatch.setattr(booster, "_from_total", record_task_count)
    return task_counts


def fit_single_round(spark, num_partitions):
    history_df = make_synthetic_history(spark).selectExpr(
        "*", "IF(row_id < 1300, 'train', 'valid') AS split"
    )
    settings = BoosterSettings(max_rounds=1)
    return fit_booster(
        history_df.repartition(num_partitions, "row_id"), settings=settings
    )


def test_result_task_count_is_capped_at_core_count(spark, tasks_per_pass):
    cores = spark.sparkContext.defaultParallelism
    assert fit_single_round(spark, 3 * cores) == fit_single_round(spark, 1)
    assert tasks_per_pass == [cores, cores, 1, 1]


def test_uses_more_tasks_than_cores_when_row_limit_is_exceeded(
    spark, tasks_per_pass, monkeypatch
):
    monkeypatch.setattr(booster, "_MOST_ROWS_PER_TASK", 20)
    assert fit_single_round(spark, 65) == fit_single_round(spark, 1)
    assert tasks_per_pass == [65, 65, 1, 1]
