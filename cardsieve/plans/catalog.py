"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cardsieve.plans import (
    evaluation,
    features,
    ingest,
    monitoring,
    scoring,
    stores,
    streams,
    training,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        ingest,
        features,
        training,
        scoring,
        evaluation,
        streams,
        stores,
        monitoring,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
