"""Compare every job that has a DuckDB query against it, on the smallest sample plus edge cases."""

import importlib.util
import math

import pyarrow as pa
import pytest

from cardsieve.plans.catalog import JOBS
from tests.builders import as_bytes, read_sample, write_data_folder
from tests.compare import assert_same_rows, run_sql

# Synthetic test data, some of it deliberately malformed.
EDGE_CASE_PAYLOADS = [
    *(None, " ", "[]", '{"V1": 1} x', b"\xff", {}, {"V2": "NaN"}, {"Class": True}),
    {
        "transaction_id": "hot",
        "Amount": None,
        "V14": -9,
        "Class": 1.0,
        "velocity_1h": "fast",
    },
    {
        "transaction_id": "",
        "V1": math.inf,
        "v1": 2,
        "extra": {"V1": [1]},
        "account_age_days": 3,
    },
]
EDGE_CASE_CSV_LINES = {
    "only header.csv": ["V1"],
    "../ünusual/name": [
        '"Class",V14,transaction_id\r',
        "1,-9,a\r",
        "",
        "1",
        "1,x,a",
        ',inf,""',
    ],
}


def statement_of(job):
    """Return the SQL constant named after the job from its sibling ``_sql`` module, or None."""
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(importlib.import_module(module_name), job.__name__.upper(), None)
    return None


@pytest.fixture(scope="module")
def odd_data(tmp_path_factory, tiny_data):
    """Write a sample with key skew, missing values and duplicates.

    About a third of the messages and documents share one transaction ID.
    """
    table_names = (
        "txn_messages",
        "clean_txns",
        "fraud_alerts",
        "csv_lines",
        "txn_history",
        "raw_txns",
    )
    samples = {name: read_sample(tiny_data, name) for name in table_names}
    rows = {name: sample.to_pylist() for name, sample in samples.items()}

    for i, message in enumerate(rows["txn_messages"][::3]):
        hot_key_payload = {
            "transaction_id": "hot",
            "V14": -(i % 9),
            "Amount": i,
            "Class": i % 3,
        }
        message["payload"] = as_bytes(hot_key_payload)
    for message, payload in zip(rows["txn_messages"][1::21], EDGE_CASE_PAYLOADS):
        message["payload"] = as_bytes(payload)
    for message in rows["txn_messages"][::40]:
        message["sent_at"] = None
    rows["txn_messages"][-1]["partition_id"] = 99
    for store in ("clean_txns", "fraud_alerts"):
        for i, document in enumerate(rows[store][::3]):
            document["transaction_id"] = {1: None, 2: ""}.get(i % 20, "hot")
    edge_case_lines = [
        (name, *line)
        for name in EDGE_CASE_CSV_LINES
        for line in enumerate(EDGE_CASE_CSV_LINES[name], 1)
    ]
    for line_id, line in enumerate(edge_case_lines):
        rows["csv_lines"].append(
            dict(zip(samples["csv_lines"].column_names, (line_id, *line)))
        )
    fraud_row = next(row for row in rows["txn_history"] if row["is_fraud"] == 1)
    rows["txn_history"] += [{**fraud_row, "row_id": -n} for n in range(1, 9)]
    rows["txn_history"] += [
        {"row_id": -9, "is_fraud": 1},
        {"row_id": -10, "is_fraud": 7},
    ]
    rows["raw_txns"] += [{"raw_id": -1}, *[{"raw_id": -2, "amount": 1e12}] * 40]

    tables = {
        name: pa.Table.from_pylist(rows[name], samples[name].schema)
        for name in table_names
    }
    return write_data_folder(tmp_path_factory.mktemp("odd"), tiny_data, **tables)


@pytest.fixture(scope="module")
def results(selected_jobs, start_job, odd_data):
    return {job: start_job(job, odd_data) for job in selected_jobs}


@pytest.mark.parametrize("job", list(filter(statement_of, JOBS.values())))
def test_job_output_matches_reference_sql(results, odd_data, job):
    assert_same_rows(results[job].result(), run_sql(statement_of(job), odd_data))
