"""Invariant checks for jobs that involve randomness, approximation or model training."""

import json
import math
import uuid

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Row
from cardsieve.plans import evaluation, features, ingest, shared_sql, streams
from cardsieve.plans.features_sql import MINORITY_NEIGHBOURS
from cardsieve.plans.ingest_sql import CSV_LOAD_TYPED, PARSE_EVENTS, REPLAY_SCHEDULE
from cardsieve.schema import PREDICTORS, PREDICTOR_COLUMNS, to_column_name
from tests import brute_force
from tests.builders import read_labelled_sample, read_sample
from tests.compare import run_sql

COLUMNS = list(PREDICTOR_COLUMNS)


def with_job_result(job):
    """Parametrize a test so ``result`` is the job's small-sample output, as an Arrow table."""
    return pytest.mark.parametrize("job", [job])


@pytest.fixture(scope="module")
def started(selected_jobs, start_job, small_data):
    return {job: start_job(job, small_data) for job in dict.fromkeys(selected_jobs)}


@pytest.fixture
def result(started, job):
    return started[job].result()


def as_tuples(table):
    return [tuple(row.values()) for row in table.to_pylist()]


def assert_approx_quantile(estimate, values, probability):
    values, last_index = np.sort(values), len(values) - 1
    low = math.floor((probability - 0.001) * last_index)
    high = math.ceil((probability + 0.001) * last_index)
    assert values[low] <= estimate <= values[high]


def compute_reference_auc(scored, score_column="fraud_prob"):
    return brute_force.auc(scored.is_fraud, scored[score_column])


@with_job_result(ingest.csv_publish_events)
def test_published_messages_match_source_records(result, small_data):
    records = run_sql(CSV_LOAD_TYPED, small_data).sort_by("line_id").to_pylist()
    messages = [Row(**row) for row in result.sort_by("line_id").to_pylist()]
    for record, message in zip(records, messages, strict=True):
        event = json.loads(message.payload)
        assert (message.key_count, message.amount) == (len(event), record["amount"])
        assert message.given_id == record["transaction_id"]
        assert event["transaction_id"] == message.transaction_id
        assert message.given_id == message.transaction_id or uuid.UUID(
            message.transaction_id
        )
        for name in PREDICTORS:
            value = event.get(name, math.nan)
            assert record[to_column_name(name)] == (
                value if math.isfinite(value) else None
            )


@with_job_result(ingest.send_interrupt_and_continue)
def test_resumed_send_has_no_gaps_or_duplicates(result, small_data):
    records = run_sql(CSV_LOAD_TYPED, small_data).to_pandas().set_index("line_id")
    expected_order = (
        run_sql(REPLAY_SCHEDULE, small_data).sort_by("seq")["line_id"].to_pylist()
    )
    sent = result.to_pandas().sort_values("seq")
    assert list(sent.line_id) == expected_order and list(sent.seq) == list(
        range(1, len(expected_order) + 1)
    )
    np.testing.assert_array_equal(sent.amount, records.amount[expected_order])
    assert set(sent.send_no) == {1, 2} and sent.send_no.is_monotonic_increasing
    assert (sent.reported_count == sent.groupby("send_no").seq.transform("size")).all()
    assert (
        sent.msg_id.is_unique
        and sent.groupby("partition_id").msg_offset.diff().min() > 0
    )


@with_job_result(ingest.assign_ids_and_times)
def test_every_raw_transaction_gets_id_and_event_time(result, small_data):
    raw = read_sample(small_data, "raw_txns").to_pandas().drop_duplicates("raw_id")
    filled = result.to_pandas()
    joined = filled.merge(raw, on="raw_id", suffixes=("", "_raw"), validate="1:1")
    is_blank_id = joined.transaction_id_raw.fillna("").str.strip(" ") == ""
    assert len(joined) == len(raw) and joined.event_time.notna().all()
    assert (joined.id_assigned == is_blank_id).all()
    assert joined[is_blank_id].transaction_id.map(uuid.UUID).is_unique
    assert (joined.transaction_id == joined.transaction_id_raw)[~is_blank_id].all()
    assert (joined.time_assigned == (joined.event_time != joined.event_time_raw)).all()


@with_job_result(features.amount_outliers_approx)
def test_outlier_scores_use_approx_quartiles(result):
    scored = result.to_pandas()
    [(q1, q3)] = set(zip(scored.q1, scored.q3))
    assert_approx_quantile(q1, scored.amount, 0.25)
    assert_approx_quantile(q3, scored.amount, 0.75)
    expected_scores = (scored.amount - scored.amount.clip(q1, q3)).abs() / (q3 - q1)
    np.testing.assert_allclose(scored.outlier_score, expected_scores)
    assert (
        scored.raw_id.is_unique and (scored.is_outlier == (expected_scores > 1.5)).all()
    )


@with_job_result(features.feature_medians_approx)
def test_approx_medians_are_within_tolerance(result, small_data):
    events = run_sql(PARSE_EVENTS, small_data).to_pandas()
    medians = as_tuples(result)
    assert len(medians) == len(PREDICTORS)
    for name, count, median in medians:
        assert count == events[to_column_name(name)].count()
        assert_approx_quantile(median, events[to_column_name(name)].dropna(), 0.5)


@with_job_result(streams.stream_latency_approx)
def test_approx_latency_percentiles_are_within_tolerance(result, small_data):
    query = f"""WITH {shared_sql.BATCHED_MESSAGES_CTE}
        SELECT date_trunc('hour', committed_at) AS hour, epoch_us(committed_at - sent_at) / 1000 ms
        FROM held JOIN txn_messages USING (msg_id) WHERE committed_at >= sent_at"""
    latencies_by_hour = dict(
        list(run_sql(query, small_data).to_pandas().groupby("hour").ms)
    )
    for hour, count, p95, p99, max_latency in as_tuples(result):
        latencies = latencies_by_hour.pop(hour)
        assert (count, max_latency) == (len(latencies), latencies.max())
        assert_approx_quantile(p95, latencies, 0.95)
        assert_approx_quantile(p99, latencies, 0.99)
    assert not latencies_by_hour


@with_job_result(evaluation.roc_auc_daily_approx)
def test_approx_daily_auc_is_within_tolerance(result, small_data):
    scores_cte = shared_sql.scores("s", "events", "boosted")
    query = f"""WITH RECURSIVE {shared_sql.EVENTS_CTE}, {scores_cte}
        SELECT sent_at::DATE AS sent_day, is_fraud, fraud_prob FROM s WHERE is_fraud IS NOT NULL"""
    rows_by_day = run_sql(query, small_data).to_pandas().groupby("sent_day")
    expected = {
        day: compute_reference_auc(rows) if rows.is_fraud.nunique() == 2 else None
        for day, rows in rows_by_day
    }
    actual = as_tuples(result.select(["sent_day", "auc"]))
    assert dict(actual) == pytest.approx(expected, abs=0.005)


@with_job_result(features.minority_neighbours_approx)
def test_approx_neighbour_distances_are_within_tolerance(result, small_data):
    approx = result.to_pandas()
    exact = run_sql(MINORITY_NEIGHBOURS, small_data).to_pandas()
    assert (
        len(approx) == len(exact)
        and approx.distance.sum() <= 1.05 * exact.distance.sum()
    )


@with_job_result(features.smote_oversample)
def test_smote_balances_classes_using_nearest_neighbours(result, small_data):
    synthetic = result.to_pandas()
    neighbours = run_sql(MINORITY_NEIGHBOURS, small_data).to_pandas()
    assert len(synthetic) == np.ptp(
        read_labelled_sample(small_data).is_fraud.value_counts()
    )
    assert set(zip(synthetic.base_id, synthetic.neighbour_id)) <= set(
        zip(neighbours.row_id, neighbours.neighbour_id)
    )


@pytest.mark.parametrize(
    ("job", "percent"),
    [(features.split_stratified, 30), (features.split_three_way, 20)],
)
def test_splits_are_stratified_by_class(result, small_data, percent):
    class_counts = read_labelled_sample(small_data).is_fraud.value_counts()
    assignments = result.to_pandas()
    holdout_counts = assignments[assignments.split == "test"].is_fraud.value_counts()
    assert dict(holdout_counts) == dict(np.ceil(class_counts * percent / 100))


@with_job_result(features.prepare_training_set)
def test_preprocessing_is_fitted_on_train_split_only(result, small_data):
    prepared = result.to_pandas()
    original_rows = (
        prepared[prepared.origin == "given"].set_index("row_id").sort_index()
    )
    sample = read_labelled_sample(small_data).sort_index()[COLUMNS]
    is_train = (original_rows.split == "train").to_numpy()
    imputed = sample.fillna(sample[is_train].median())
    standardised = (imputed - imputed[is_train].mean()) / imputed[is_train].std(ddof=0)
    np.testing.assert_allclose(original_rows[COLUMNS], standardised, atol=1e-9)
    assert set(prepared[prepared.origin == "synthetic"].split) == {"train"}
    assert prepared[prepared.split == "train"].is_fraud.mean() == 0.5


@with_job_result(streams.continuous_retrain_and_swap)
def test_each_batch_is_scored_by_model_active_after_previous_batch(result, small_data):
    checks = result.to_pandas()
    assert checks.event_count.sum() == len(run_sql(PARSE_EVENTS, small_data))
    assert checks.retrained.any() and not checks.retrained[0]
    assert checks.retrained[checks.promoted].all()
    promoted_versions = (checks.retrained.cumsum() + 1).where(checks.promoted, 1)
    pd.testing.assert_series_equal(
        checks.model_version, promoted_versions.cummax(), check_names=False
    )
    previous_versions = checks.model_version.shift(fill_value=1)
    assert list(checks.scored_with) == [
        f"forest@{version}" for version in previous_versions
    ]


@with_job_result(streams.train_deploy_and_score)
def test_newly_trained_forest_scores_stream(result, small_data):
    scored = result.to_pandas()
    assert sorted(scored.msg_id) == sorted(
        run_sql(PARSE_EVENTS, small_data)["msg_id"].to_pylist()
    )
    assert compute_reference_auc(scored) >= 0.9


@with_job_result(streams.stream_bounded_batches)
def test_backlog_is_processed_in_bounded_batches_in_offset_order(result, small_data):
    delivered = result.to_pandas()
    batch_sizes = delivered.batch_no.value_counts().sort_index()
    assert delivered.msg_id.is_unique
    assert len(delivered) == len(read_sample(small_data, "txn_messages"))
    assert (
        list(batch_sizes.index) == list(range(len(batch_sizes)))
        and batch_sizes.max() <= 1000
    )
    batches_by_partition = (
        delivered.sort_values("msg_offset").groupby("partition_id").batch_no
    )
    assert batches_by_partition.is_monotonic_increasing.all()


@with_job_result(streams.stream_progress_log)
def test_progress_log_accounts_for_every_message(result, small_data):
    log = result.to_pandas()
    assert log.batch_id.is_unique and (log.duration_ms >= log.write_ms).all()
    assert log.input_rows.sum() == len(read_sample(small_data, "txn_messages"))
