"""Spark session setup and configuration. Every job also accepts an externally created session."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # HotSpot does not JIT-compile methods above this size, which wide projections can exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_settings_lock = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with library defaults; ``master`` falls back to ``spark-submit``."""
    builder = SparkSession.builder.appName("cardsieve")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode (a single process on one machine)."""
    return spark.sparkContext.master.split("[")[0] == "local"


@contextmanager
def temporary_settings(
    spark: SparkSession, defaults: Mapping[str, str], overrides: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``overrides`` and any unset ``defaults``, restoring the previous settings on exit."""
    with _settings_lock:
        previous = {key: spark.conf.get(key, None) for key in {**defaults, **overrides}}
        changes = {
            key: value for key, value in defaults.items() if previous[key] is None
        }
        changes.update(overrides)
        for key, value in changes.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key in changes:
                if previous[key] is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, previous[key])
