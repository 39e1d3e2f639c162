"""Deterministic ids and pseudorandom values derived from a row's key.

A task retried after executor loss must produce the same output regardless of row order, so these
functions avoid ``uuid()`` and ``rand()``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    md5,
    pmod,
    regexp_replace,
    shiftrightunsigned,
    when,
    xxhash64,
)

from cardsieve.functions.columns import ColumnOrName, as_column

# Captures the five UUID groups, excluding the version and variant digits.
_UUID_GROUPS = "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$"


def derived_uuid(namespace: str, *key_cols: ColumnOrName) -> Column:
    """Generate a lowercase, name-based UUID from the non-null key columns."""
    digest = md5(concat_ws("/", lit(namespace), *key_cols))
    return regexp_replace(digest, _UUID_GROUPS, "$1-$2-3$3-8$4-$5")


def random_key(key: ColumnOrName, salt: str, seed: int) -> Column:
    """Hash the key to a pseudorandom 64-bit integer.

    Distinct keys never collide: for a fixed seed, xxHash64 is a bijection on 8-byte values.
    """
    return xxhash64(lit(seed).cast("bigint"), lit(salt), as_column(key).cast("bigint"))


def random_below(upper_bound: int, key: ColumnOrName, salt: str, seed: int) -> Column:
    """Return a uniformly distributed integer in ``[0, upper_bound)``."""
    return pmod(random_key(key, salt, seed), lit(upper_bound))


def random_fraction(key: ColumnOrName, salt: str, seed: int) -> Column:
    """Return a uniformly distributed double in ``[0, 1)``."""
    return shiftrightunsigned(random_key(key, salt, seed), 11) / 2.0**53


def experiment_arm(transaction_id: ColumnOrName) -> Column:
    """Assign arm 'a' or 'b' by the id's MD5 hash, so retries get the same arm. Null ids get 'a'."""
    return when(md5(transaction_id) >= "8", "b").otherwise("a")
