"""Helpers for building small synthetic corpora and reading sample tables as Python rows."""

import os
import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardsieve.operators.frames import create_local_frame
from cardsieve.sources.tables import table_path

SYLLABLES = ("ka", "lo", "mi", "ne", "pu", "ra", "si", "to", "vu", "we", "xa", "zo")
EDGE_CASE_TEXTS = (
    None,
    "",
    " \n\t ",
    "x",
    "12 + 34",
    "Ünï çödé 世界 😀\x00 a▁b",
    "a\r\nb  c ",
)


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text`` and any extra columns, in up to 3 partitions."""
    schema = ", ".join(filter(None, ["doc_id bigint, text string", extra_schema]))
    return create_local_frame(spark, rows, schema).coalesce(3)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns to test name collisions and quoting, each with its own name as the value."""
    return docs.withColumns(
        {name: lit(name) for name in ("a.b", "_key", "_record", *names)}
    )


def make_words(
    count: int, seed: object, syllables: tuple[str, ...] = SYLLABLES
) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def make_text(count: int, seed: object, syllables: tuple[str, ...] = SYLLABLES) -> str:
    return " ".join(make_words(count, seed, syllables))


def read_sample_rows(data_dir: str, name: str = "documents") -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
