"""File-based model registry, written by training jobs and read by scorers.

A model is three small Parquet tables: ``saved_models``, ``model_features`` and ``model_nodes``::

    <folder>/<tables>                      version 0 of every model listed in the tables
    <folder>/versions/<name>/<n>/<tables>  later versions, immutable once written
    <folder>/promotions/<name>/<i>-<n>     marker: the i-th promotion made version n current
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import col, lit

from cardsieve.folders import Folder
from cardsieve.models.scoring import Feature, SavedModel
from cardsieve.models.trees import NODE_SCHEMA
from cardsieve.operators.frames import create_local_frame
from cardsieve.sources.tables import TABLE_SCHEMAS, read_table, table_path

# The scorer uses the first of these models that exists in the registry.
MODEL_PREFERENCE = ("forest", "boosted")

# Models are sent to every executor; this many nodes take about 200 MB on each.
MAX_MODEL_ROWS = 5_000_000

_TABLES = ("saved_models", "model_features", "model_nodes")


class ModelFolder:
    """Registry that stores numbered model versions and tracks each model's current version."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def load(self, name: str, version: int | None = None) -> SavedModel:
        """Load the given version of a model, defaulting to the current one."""
        version = self.current_version(name) if version is None else version
        models = _read_models(self.location(name, version), [name])
        if not models:
            raise self._not_found(name)
        return models[name]

    def require(self, names: Sequence[str]) -> list[SavedModel]:
        """Load the current versions of several models together, raising if any is missing."""
        models = self.load_all(names)
        if missing := set(names) - {model.name for model in models}:
            raise self._not_found(min(missing))
        return models

    def load_all(self, names: Sequence[str] | None = None) -> list[SavedModel]:
        """Load the current versions of the named models in order, skipping missing ones.

        Loads all models by default.
        """
        models = _read_models(self.folder, names)
        for name in (self.folder / "promotions").names():
            if names is None or name in names:
                models[name] = self.load(name)
        return [models[name] for name in names or sorted(models) if name in models]

    def deployed(
        self, preference: Sequence[str] = MODEL_PREFERENCE
    ) -> list[SavedModel]:
        """Load the available scoring models in preference order, raising if there are none."""
        models = self.load_all(preference)
        if not models:
            raise FileNotFoundError(
                f"{self.folder} holds none of the models {list(preference)}; train and save one"
            )
        return models

    def save(self, model: SavedModel) -> int:
        """Write a new version and return its number. Scorers ignore it until it is promoted."""
        with self.new_version(model.name) as (version, staging_dir):
            write_model(model, staging_dir)
        return version

    @contextmanager
    def new_version(
        self, name: str, origin: str | None = None
    ) -> Iterator[tuple[int, Folder]]:
        """Yield the next version number and a staging folder that is committed as that version.

        ``origin`` identifies the run that produced the version, so that a retry can look it up.
        """
        version = max(self._versions(name), default=0) + 1
        with self.location(name, version).staged() as staging_dir:
            if origin:
                (staging_dir / "origin" / origin).create()
            yield version, staging_dir

    def version_from(self, name: str, origin: str) -> int | None:
        """Return the version saved with this origin, or None."""
        markers = (
            (n, self.location(name, n) / "origin" / origin)
            for n in self._versions(name)
        )
        return next((version for version, marker in markers if marker.exists()), None)

    def promote(self, name: str, version: int) -> None:
        """Make a version the current one; promoting an older one rolls back."""
        if not self.location(name, version).exists():
            raise FileNotFoundError(
                f"no version {version} of model {name!r} in {self.folder}"
            )
        promotions = self.folder / "promotions" / name
        (promotions / f"{len(promotions.names()) + 1:09d}-{version}").create()

    def deploy(self, model: SavedModel) -> int:
        """Save a model as a new version, promote it and return the version number."""
        version = self.save(model)
        self.promote(model.name, version)
        return version

    def current_version(self, name: str) -> int:
        promotions = (self.folder / "promotions" / name).names()
        return int(promotions[-1].split("-")[1]) if promotions else 0

    def location(self, name: str, version: int) -> Folder:
        return self.folder / "versions" / name / version if version else self.folder

    def _versions(self, name: str) -> list[int]:
        return list(map(int, (self.folder / "versions" / name).names()))

    def _not_found(self, name: str) -> FileNotFoundError:
        return FileNotFoundError(
            f"no model {name!r} in {self.folder}; train and save it first"
        )


def write_model(model: SavedModel, folder: Folder) -> None:
    spark = folder.spark
    metadata = [(model.name, model.kind, model.intercept)]
    features = [
        (model.name, index, *feature) for index, feature in enumerate(model.features)
    ]
    nodes = NODE_SCHEMA.empty_table() if model.nodes is None else model.nodes
    dfs = [
        create_local_frame(spark, metadata, TABLE_SCHEMAS["saved_models"]),
        create_local_frame(spark, features, TABLE_SCHEMAS["model_features"]),
        spark.createDataFrame(nodes).select(lit(model.name).alias("model_name"), "*"),
    ]
    for table, df in zip(_TABLES, dfs):
        df.coalesce(1).write.parquet(table_path(folder.path, table))


def _read_models(folder: Folder, names: Sequence[str] | None) -> dict[str, SavedModel]:
    """Read the three model tables in one Spark job, with the result capped by ``MAX_MODEL_ROWS``."""
    dfs = [
        read_table(folder.spark, folder.path, table).withColumn("source", lit(table))
        for table in _TABLES
        if Folder(folder.spark, table_path(folder.path, table)).exists()
    ]
    if not dfs:
        return {}
    combined_df = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
    if names is not None:
        combined_df = combined_df.filter(col("model_name").isin(list(names)))
    rows = combined_df.coalesce(1).limit(MAX_MODEL_ROWS + 1).toArrow()
    if rows.num_rows > MAX_MODEL_ROWS:
        raise ValueError(
            f"the models in {folder} have more than {MAX_MODEL_ROWS} nodes"
        )

    def get_model_rows(table: str, name: str) -> pa.Table:
        return rows.filter(
            (pc.field("source") == table) & (pc.field("model_name") == name)
        )

    models = {}
    for metadata in rows.filter(pc.field("source") == "saved_models").to_pylist():
        name = metadata["model_name"]
        features = tuple(
            Feature(
                f["feature_name"],
                f["fill_value"],
                f["center"],
                f["spread"],
                f["weight"],
            )
            for f in get_model_rows("model_features", name)
            .sort_by("feature_no")
            .to_pylist()
        )
        nodes = get_model_rows("model_nodes", name).select(NODE_SCHEMA.names)
        models[name] = SavedModel(
            name, metadata["model_kind"], metadata["intercept"], features, nodes
        )
    return models
