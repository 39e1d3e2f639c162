"""Shared operator helpers for sanitising text, building document keys and running kernels."""

import operator
import os
import pickle
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from cardsieve.llm.arrays import iter_slices
from cardsieve.llm.sieve import split_by_bitmap
from cardsieve.operators.frames import compute_once, unique_column_name
from cardsieve.operators.joins import BROADCAST_ROWS
from cardsieve.workspace import materialise_as_parquet


def sanitised_text() -> Column:
    """Return ``text`` with nulls replaced by an empty string and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def document_key() -> Column:
    """Return a key that identifies a document even when ids are duplicated or null.

    It sorts by id with nulls last. Rows with the same id and text count as one document.
    """
    return struct(
        isnull("doc_id").alias("lacks_id"),
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(sanitised_text()).alias("text_hash"),
    )


def exclude_documents(
    docs: DataFrame, keys: DataFrame, broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Return the documents whose ``document_key`` is not in the single column of ``keys``.

    The keys are counted, and a small set is broadcast to avoid shuffling the texts. Otherwise a
    bitmap of the keys' ids prefilters the documents, so only possible matches are shuffled.
    """
    key_col = unique_column_name("key", docs)
    keys = materialise_as_parquet(keys.toDF(key_col), "dropped")
    is_excluded = document_key() == col(key_col)
    num_keys = keys.count()
    if num_keys <= broadcast_rows:
        return docs.join(broadcast(keys), is_excluded, "anti")
    unmatched, candidates = split_by_bitmap(
        docs, keys.select(col(key_col)["doc_id"].alias("doc_id")), num_keys
    )
    return unmatched.union(candidates.join(keys, is_excluded, "anti"))


def join_findings(
    docs: DataFrame, findings: DataFrame, build_struct: Callable[[Column], Column]
) -> DataFrame:
    """Left-join ``findings`` and add the fields of ``build_struct(finding)`` as columns.

    ``findings`` has two columns: a unique ``document_key`` and the finding for that document.
    The finding is null for unmatched documents.
    """
    key_col = unique_column_name("key", docs)
    finding_col = unique_column_name("finding", docs)
    joined = docs.withColumn(key_col, document_key()).join(
        findings.toDF(key_col, finding_col), key_col, "left"
    )
    return with_struct_fields(joined, build_struct(col(finding_col))).drop(
        key_col, finding_col
    )


def with_struct_fields(docs: DataFrame, struct_expr: Column) -> DataFrame:
    """Add each field of a struct as a column. The struct is computed once per row."""
    temp_col = unique_column_name("record", docs)
    with_struct = compute_once(docs, temp_col, struct_expr)
    field_names = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {name: col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply a vectorised function to whole texts as an Arrow UDF, a few megabytes at a time."""

    @arrow_udf(return_type)
    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[row_slice]) for row_slice in iter_slices(texts)]
        )

    return apply_kernel(sanitised_text())


def broadcast_per_worker(
    spark: SparkSession, factory: Callable[[], object]
) -> Broadcast:
    """Create a broadcast whose value is built once per Python worker and reused across tasks."""
    pickled_factory = _DeferredCall(pickle.loads, cloudpickle.dumps(factory))
    return spark.sparkContext.broadcast(_DeferredCall(operator.call, pickled_factory))


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read the tokenizer file at ``path``, defaulting to ``default_name`` in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give a tokenizer's path, or set TOKENIZER_DIR to find {default_name}"
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()


class _DeferredCall:
    """Unpickles as the result of calling a function."""

    def __init__(self, func: Callable, *args: object):
        self._call = func, args

    def __reduce__(self) -> tuple:
        return self._call
