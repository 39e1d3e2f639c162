"""Building blocks for column expressions."""

from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import array, col, lit, octet_length, substring, transform

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def double_array(values: Iterable[float | None]) -> Column:
    """Build an ``array<double>`` literal, converting None to NaN."""
    return lit(np.array(list(values), np.float64))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), body)[0]


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the true conditions in each row; return null if any condition is null."""
    return sum((condition.cast("int") for condition in conditions), lit(0))


def drop_last_byte(text: ColumnOrName) -> Column:
    """Drop the last byte using a binary substring, which avoids decoding the text."""
    return substring(as_column(text).cast("binary"), 1, octet_length(text) - 1).cast(
        "string"
    )
