"""Engineered features derived from the transaction amount and event time."""

from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit, ln, weekday, when

from cardsieve.functions.columns import ColumnOrName, as_column
from cardsieve.functions.numbers import finite, is_finite
from cardsieve.functions.times import day

QUARTILES = (0.25, 0.75)
OUTLIER_FENCE = 1.5


def log_amount(amount: ColumnOrName) -> Column:
    """Return the natural log of the amount if it is positive and finite, otherwise null."""
    return ln(finite(amount))


def outlier_score(amount: ColumnOrName, q1: float | None, q3: float | None) -> Column:
    """Return the amount's distance outside ``[q1, q3]`` in multiples of the IQR."""
    if q1 is None or q3 is None:
        return lit(None).cast("double")
    amount = as_column(amount)
    distance = greatest(lit(0.0), q1 - amount, amount - q3)
    return when(is_finite(amount), finite(distance / (q3 - q1)) if q3 > q1 else 0.0)


def day_of_week(time: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return weekday(day(time)).cast("double")


def is_weekend(time: ColumnOrName) -> Column:
    return (day_of_week(time) >= 5).cast("double")


def engineered(q1: float | None, q3: float | None) -> dict[str, Column]:
    """Build all features from ``amount``, its quartiles and ``event_time``, keyed by name."""
    return {
        "log_amt": log_amount("amount"),
        "outlier_score": outlier_score("amount", q1, q3),
        "day_of_week": day_of_week("event_time"),
        "is_weekend": is_weekend("event_time"),
    }
