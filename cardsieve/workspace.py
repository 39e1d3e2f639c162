"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

They outlive any executor, so a lost one costs a retry of its tasks and nothing more.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from cardsieve.folders import Folder
from cardsieve.session import is_local


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the session's checkpoint folder, which must be configured unless running locally."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    path = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if path is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="cardsieve-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def new_temp_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique path under the shared folder."""
    return get_shared_folder(spark) / "cardsieve" / f"{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, path: str | None, prefix: str) -> Folder:
    """Return a job's output folder: ``path`` if given, otherwise a new temporary folder."""
    return Folder(spark, path) if path else new_temp_folder(spark, prefix)


def resolve_output_table(spark: SparkSession, path: str | None, name: str) -> Folder:
    """Return the table location for a single-output job: ``name`` under its output folder."""
    return resolve_output_folder(spark, path, name) / name


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise the DataFrame and truncate its lineage, preserving partitioning and order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialise_as_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Materialise the DataFrame as a Parquet table, which is smaller than a checkpoint.

    This allows column pruning but does not preserve partitioning or order.
    """
    path = new_temp_folder(df.sparkSession, prefix).path
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
