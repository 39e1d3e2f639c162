"""Column expressions that map a fraud probability to a decision."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from cardsieve.functions.columns import ColumnOrName, as_column

ALERT_THRESHOLD = 0.5
HIGH_RISK = 0.8


def flagged(
    score: ColumnOrName = "fraud_prob", threshold: float = ALERT_THRESHOLD
) -> Column:
    """Return 1 if the score is at or above the threshold, and 0 if it is below."""
    return (as_column(score) >= threshold).cast("int")


def store(
    score: ColumnOrName = "fraud_prob", threshold: float = ALERT_THRESHOLD
) -> Column:
    """Return the name of the store to route the decision to."""
    return when(as_column(score) >= threshold, "alerts").otherwise("clean")


def risk_level(
    score: ColumnOrName = "fraud_prob", threshold: float = ALERT_THRESHOLD
) -> Column:
    """Return LOW for non-alerts, MEDIUM for alerts below ``HIGH_RISK`` and HIGH for the rest."""
    score = as_column(score)
    return (
        when(score < threshold, "LOW")
        .when(score < HIGH_RISK, "MEDIUM")
        .when(score >= HIGH_RISK, "HIGH")
    )


def decision_columns(threshold: float = ALERT_THRESHOLD) -> list[Column]:
    """Return the ``fraud_prob``, ``flagged`` and ``risk_level`` columns."""
    return [
        col("fraud_prob"),
        flagged(threshold=threshold).alias("flagged"),
        risk_level(threshold=threshold).alias("risk_level"),
    ]
