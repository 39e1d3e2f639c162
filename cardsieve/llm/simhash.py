"""Near-duplicate detection by SimHash fingerprints (Charikar, 2002).

Documents are linked if their fingerprints are within a small Hamming distance, and each connected
component is a duplicate group. Fingerprints are deduplicated first, so exact duplicates enter the
search as one row.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from cardsieve.llm.components import connected_components
from cardsieve.llm.corpus import document_key, apply_text_kernel, exclude_documents
from cardsieve.llm.pivots import find_near_duplicate_edges
from cardsieve.operators.joins import lookup_join
from cardsieve.workspace import materialise_as_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit fingerprint of a UTF-8 text.

    Words are split on ASCII whitespace, and only A to Z are lower-cased. A bit is set if it is set
    in the XXH64 hashes of more than half of the shingles, duplicates included. A text with fewer
    than ``shingle_words`` words is a single shingle, and one without words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(*(words[shift:] for shift in range(min(shingle_words, len(words)))))
    digests = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_HASH_SEED))
    hashes = np.frombuffer(b"".join(digests), np.uint8).reshape(-1, 8)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH]).reshape(
            -1, 64
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), "big", signed=True)


def mark_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``kept`` for every row.

    Each component is identified by its smallest id (nulls last), and that document is kept.
    Texts without words all have fingerprint 0 and are linked like any others. Duplicate rows
    get the same result.
    """
    return _with_canonical_keys(docs, shingle_words, max_distance).select(
        "document.doc_id",
        "fingerprint",
        col("keeper.doc_id").alias("component_id"),
        (col("document") == col("keeper")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one document per component, as selected by ``mark_near_duplicates``."""
    keyed_docs = _with_canonical_keys(docs, shingle_words, max_distance)
    return exclude_documents(
        docs, keyed_docs.filter("document != keeper").select("document")
    )


def _with_canonical_keys(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and its component's smallest key."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array([simhash(text, shingle_words) for text in encoded], pa.int64())

    fingerprint = apply_text_kernel(compute_fingerprints, "bigint").alias("fingerprint")
    fingerprints = materialise_as_parquet(
        docs.select(document_key().alias("document"), fingerprint), "fingerprints"
    )
    distinct = materialise_as_parquet(
        fingerprints.groupBy("fingerprint").agg(
            F.min("document").alias("first"), count("*").alias("n")
        ),
        "distinct-fingerprints",
    )
    roots = connected_components(
        find_near_duplicate_edges(distinct, max_distance)
    ).toDF("fingerprint", "root")
    # A singleton is its own canonical document, so only duplicates need to be looked up.
    duplicates = materialise_as_parquet(
        distinct.join(roots, "fingerprint", "left")
        .filter("n > 1 OR root IS NOT NULL")
        .select("fingerprint", "first", coalesce("root", "fingerprint").alias("root")),
        "grouped-fingerprints",
    )
    canonical_keys = duplicates.groupBy("root").agg(F.min("first").alias("keeper"))
    key_lookup = lookup_join(duplicates, canonical_keys, "root", "fingerprint").select(
        "fingerprint", "keeper"
    )
    joined = lookup_join(fingerprints, key_lookup, "fingerprint", "document", "left")
    return joined.withColumn("keeper", coalesce("keeper", "document"))
