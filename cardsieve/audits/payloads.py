"""Audit producer payload keys against the expected schema and model features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count_if,
    explode,
    inline,
    lit,
    map_entries,
    struct,
    when,
)

from cardsieve.functions.numbers import is_finite
from cardsieve.functions.times import day
from cardsieve.operators.frames import with_slot_names
from cardsieve.operators.joins import lookup_join
from cardsieve.schema import FIELDS, ID_KEY
from cardsieve.sources.messages import (
    JSON_TYPES,
    extract_raw_features,
    json_type,
    with_json_fields,
)
from cardsieve.workspace import checkpoint

EXPECTED_KEYS = [*FIELDS, ID_KEY]


def keys_by_day(messages: DataFrame) -> DataFrame:
    """Count absences and JSON types per day and top-level key in well-formed messages.

    Expected keys are reported for every day; other keys only for the days on which they occur.
    """
    # Append a null-key entry to each message to get the daily message count. Wrap the date in a
    # struct to make the join null-safe.
    entries = with_json_fields(messages).select(
        struct(day("sent_at").alias("date")).alias("sent"),
        inline(array_append(map_entries("members"), None)).alias("key_name", "value"),
    )
    value_type = json_type("value").alias("json_type")
    entry_counts = checkpoint(entries.groupBy("sent", "key_name", value_type).count())
    daily_totals = entry_counts.filter("key_name IS NULL").selectExpr(
        "sent", "count AS messages"
    )
    expected_keys = daily_totals.select(
        "sent", explode(lit(EXPECTED_KEYS)).alias("key_name")
    )

    type_count_exprs = {
        f"as_{name}": when(col("json_type") == name, col("count")).otherwise(0)
        for name in JSON_TYPES
    }
    key_stats = (
        entry_counts.filter("key_name IS NOT NULL")
        .unionByName(expected_keys, allowMissingColumns=True)
        .groupBy("sent", "key_name")
        .agg(
            *(F.sum(count).alias(column) for column, count in type_count_exprs.items())
        )
    )
    return lookup_join(key_stats, daily_totals, "sent", "key_name").select(
        col("sent.date").alias("sent_day"),
        "key_name",
        col("key_name").isin(EXPECTED_KEYS).alias("is_expected"),
        (col("messages") - sum(map(col, type_count_exprs))).alias("absent"),
        *type_count_exprs,
    )


def feature_coverage(messages: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Count the events where each feature is ``usable``, ``absent`` or present but ``unusable``."""
    slot_counts = (
        extract_raw_features(messages, feature_names)
        .selectExpr("posexplode_outer(sent) AS (slot, value)")
        .groupBy("slot")
        .agg(
            F.count("*").alias("events"),
            F.count("value").alias("present"),
            count_if(is_finite("value")).alias("usable"),
        )
    )
    feature_counts = with_slot_names(slot_counts, feature_names).fillna(0)
    return feature_counts.selectExpr(
        "feature_name",
        "usable",
        "events - present AS absent",
        "present - usable AS unusable",
        "try_divide(usable, events) AS coverage",
    )
