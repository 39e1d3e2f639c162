"""Pre-filter documents against a large set of ids without shuffling the documents.

Each id sets one bit in a bitmap, a Bloom filter with a single hash function. The bitmap is capped
at 64 MB regardless of the number of ids, so it can always be broadcast. The false positive rate
is 3% for up to 16 million ids, and about a third at 200 million.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from cardsieve.operators.frames import unique_column_name

# The bitmap is stored as one row per page, each sized to the output of ``bitmap_construct_agg``.
_PAGE_BITS = 1 << 15
_MAX_PAGES = 1 << 14
_BITS_PER_ID = 32


def split_by_bitmap(
    docs: DataFrame, ids: DataFrame, num_ids: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows whose ``doc_id`` is definitely not in ``ids``, and possible matches.

    ``num_ids`` only sizes the bitmap and may be approximate. Null is treated as a regular id.
    """
    page_col = unique_column_name("page", docs)
    bits_col = unique_column_name("bits", docs)
    num_pages = min(max(math.ceil(num_ids * _BITS_PER_ID / _PAGE_BITS), 1), _MAX_PAGES)
    page_index = _hash_bucket("page", num_pages)
    bit_index = _hash_bucket("bit", _PAGE_BITS)
    bitmap = broadcast(
        ids.groupBy(page_index.alias(page_col)).agg(
            bitmap_construct_agg(bit_index).alias(bits_col)
        )
    )
    might_contain = (page_index == col(page_col)) & _is_bit_set(
        col(bits_col), bit_index
    )
    return docs.join(bitmap, might_contain, "anti"), docs.join(
        bitmap, might_contain, "semi"
    )


def _hash_bucket(salt: str, num_buckets: int) -> Column:
    return pmod(xxhash64(lit(salt), col("doc_id").cast("bigint")), lit(num_buckets))


def _is_bit_set(bits: Column, position: Column) -> Column:
    position = position.cast("int")
    byte = substring(bits, shiftright(position, 3) + 1, 1)
    return getbit(conv(F.hex(byte), 16, 10).cast("int"), position % 8) == 1
