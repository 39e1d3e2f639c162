"""Builders for small synthetic test inputs."""

import json
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cardsieve.models.scoring import Feature, SavedModel
from cardsieve.models.trees import build_node_table
from cardsieve.operators.frames import create_local_frame
from cardsieve.schema import MESSAGE_SCHEMA, PREDICTOR_COLUMNS
from cardsieve.sources.tables import TABLE_SCHEMAS, table_path

NOON = datetime(2025, 5, 6, 12)


def make_messages_df(
    spark: SparkSession,
    payloads: Iterable[dict | str | bytes | None],
    first_id: int = 0,
) -> DataFrame:
    """Build one message per payload, all in partition 0, with IDs starting at ``first_id``."""
    rows = [
        (n, 0, n, NOON, as_bytes(payload))
        for n, payload in enumerate(payloads, first_id)
    ]
    return create_local_frame(spark, rows, MESSAGE_SCHEMA)


def as_bytes(payload: dict | str | bytes | None) -> bytes | None:
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    return text.encode() if isinstance(text, str) else text


def make_lines_df(spark: SparkSession, **files: Sequence[str]) -> DataFrame:
    """Build a ``csv_lines`` DataFrame from keyword arguments mapping file names to lines."""
    lines = [(name, n, text) for name in files for n, text in enumerate(files[name], 1)]
    rows = [(line_id, *line) for line_id, line in enumerate(lines)]
    return create_local_frame(spark, rows, TABLE_SCHEMAS["csv_lines"])


def make_synthetic_history(
    spark: SparkSession, count: int = 1500, seed: int = 1
) -> DataFrame:
    """Generate random transactions with some null, NaN and infinite values.

    Every tenth row is labelled as fraud, with V1 shifted up and V2 shifted down.
    """
    rng = np.random.default_rng(seed)
    labels = (np.arange(count) % 10 == 0).astype(np.int32)
    values = rng.normal(size=(len(PREDICTOR_COLUMNS), count))
    values[0] += 2.5 * labels
    values[1] -= 2.5 * labels
    for non_finite in (np.nan, np.inf, -np.inf):
        values[rng.random(values.shape) < 0.005] = non_finite
    columns = [pa.array(column, mask=rng.random(count) < 0.005) for column in values]
    names = ["row_id", *PREDICTOR_COLUMNS, "is_fraud"]
    return spark.createDataFrame(pa.table([np.arange(count), *columns, labels], names))


def make_stump_model(
    name: str = "forest",
    kind: str = "forest",
    low: float = 0.1,
    high: float = 0.9,
    on: str = "V1",
) -> SavedModel:
    """Build a decision stump: ``high`` if feature ``on`` is positive, ``low`` if not or missing."""
    nodes = build_node_table(
        [
            (0, 0, False, on, 0.0, 1, 2, 0.0),
            (0, 1, True, "", 0.0, -1, -1, low),
            (0, 2, True, "", 0.0, -1, -1, high),
        ]
    )
    return SavedModel(name, kind, 0.0, (Feature(on, 0.0),), nodes)


def read_sample(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(table_path(data_dir, name))


def write_data_folder(target: Path, sample_dir: str, **tables: pa.Table) -> str:
    """Write the given tables to ``target``, using sample data for any table not provided."""
    target.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        table = tables[name] if name in tables else read_sample(sample_dir, name)
        pq.write_table(table, table_path(str(target), name))
    return str(target)


def read_labelled_sample(data_dir: str) -> pd.DataFrame:
    """Read predictors (NaN if missing) and ``is_fraud`` of labelled rows, indexed by ``row_id``."""
    history = read_sample(data_dir, "txn_history").to_pandas().set_index("row_id")
    labelled = history.loc[
        history.is_fraud.isin([0, 1]), [*PREDICTOR_COLUMNS, "is_fraud"]
    ]
    return labelled.replace([np.inf, -np.inf], np.nan)
