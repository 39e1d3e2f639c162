"""Missing values, labels and safe arithmetic.

A number is *missing* if it is null, NaN or infinite.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exp, expr, lit, size, try_divide, when

from cardsieve.functions.columns import ColumnOrName, as_column
from cardsieve.schema import FIELD_COLUMNS


def is_finite(value: ColumnOrName) -> Column:
    """Check whether the value is finite; return null for null input.

    Spark orders NaN above infinity, so one comparison excludes both.
    """
    return F.abs(value) < math.inf


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def filled(value: ColumnOrName, fill: Column | float) -> Column:
    """Replace missing values with ``fill``."""
    return finite(value).otherwise(fill)


def label(value: ColumnOrName) -> Column:
    """Convert 0 or 1 to an integer label; return null for any other value."""
    value = as_column(value)
    return when(value == 0, 0).when(value == 1, 1)


def clean_columns(columns: Iterable[str] = FIELD_COLUMNS) -> list[Column]:
    """Replace missing values and invalid labels with null, preserving column names."""
    # A SQL string takes one JVM call per column instead of five, which adds up over many columns.
    return [
        (
            label(column).alias(column)
            if column == "is_fraud"
            else expr(f"IF(abs({column}) < double('inf'), {column}, NULL) AS {column}")
        )
        for column in columns
    ]


def count_missing(values: ColumnOrName) -> Column:
    """Count the missing values in an array column."""
    return size(F.filter(values, lambda value: finite(value).isNull()))


def row_mean(columns: Iterable[ColumnOrName]) -> Column:
    """Compute the row-wise mean of a small number of columns."""
    first, *rest = map(as_column, columns)
    return sum(rest, first) / (1 + len(rest))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if either is null or the denominator is zero."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sigmoid(log_odds: ColumnOrName) -> Column:
    return 1.0 / (1.0 + exp(-as_column(log_odds)))
