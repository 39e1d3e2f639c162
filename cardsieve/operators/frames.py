"""Helpers for creating and reshaping DataFrames."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, explode, posexplode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsieve.functions.columns import ColumnOrName


def create_local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local relation, which needs no Spark job and has an exact size estimate."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that none of the DataFrames uses."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def compute_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column, ensuring that its expression is evaluated only once per row.

    Catalyst pushes a filter through a projection by inlining the projected expression.
    It does not push one through a generator, and this generator yields exactly one row.
    """
    return df.withColumn(name, explode(array(expr)))


def melt(
    df: DataFrame, values: Iterable[ColumnOrName], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``values`` into rows of ``slot`` (the position in the list) and ``value``.

    Grouping by slot computes a per-column statistic in one small codegen loop, whereas an
    aggregate over all columns at once would be too wide to compile.
    """
    return df.select(*keep, posexplode(array(*values)).alias("slot", "value"))


def with_slot_names(
    per_slot: DataFrame, names: Sequence[str], column: str = "feature_name"
) -> DataFrame:
    """Add names to a DataFrame with one row per slot. Missing slots get a null-filled row."""
    slots = create_local_frame(
        per_slot.sparkSession, enumerate(names), f"slot int, {column} string"
    )
    return slots.coalesce(1).join(broadcast(per_slot), "slot", "left")
