import hashlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardsieve.llm.exact_dedup import (
    drop_exact_duplicates,
    heavy_hitters,
    mark_exact_duplicates,
    misra_gries,
)
from tests.compare import collect_rows
from tests.llm.corpora import documents, with_conflicting_columns

LONG_TEXT = "long " * 300_000
TEXTS = [
    None,
    "",
    " ",
    "Case",
    "case",
    LONG_TEXT,
    LONG_TEXT + ".",
    LONG_TEXT,
    *["hot"] * 40,
    *"abcdefg" * 2,
]
ROWS = [*enumerate(TEXTS), (47, "hot"), (None, "hot"), (None, "no id"), (None, "no id")]


def expected_retained_id(text: str | None) -> int | None:
    ids = [
        doc_id
        for doc_id, other in ROWS
        if (other or "") == (text or "") and doc_id is not None
    ]
    return max(ids, default=None)


@settings(deadline=None)
@given(
    st.lists(st.lists(st.binary(max_size=1), max_size=30), max_size=5),
    st.integers(1, 4),
)
def test_misra_gries_respects_size_and_error_bounds(batches, counters):
    summary = misra_gries((pa.array(batch, pa.binary()) for batch in batches), counters)
    weights = dict(zip(*summary.to_pydict().values()))
    counts = Counter(digest for batch in batches for digest in batch)
    assert len(weights) <= counters
    for digest, count in counts.items():
        assert (
            count - counts.total() / (counters + 1) <= weights.get(digest, 0) <= count
        )


def test_heavy_hitters_are_found_across_partitions_and_counted_exactly(spark):
    digests = spark.range(0, 900, 1, 5).selectExpr(
        "id AS doc_id",
        "CAST(IF(id % 3 = 0, 'hot', CAST(id AS STRING)) AS BINARY) AS digest",
    )
    assert collect_rows(heavy_hitters(digests, counters=3)) == [(b"hot", 897, 300)]


@pytest.mark.parametrize("counters", [2, 100])
def test_marks_rows_with_max_id_of_duplicate_group(spark, counters):
    group_sizes = Counter(text or "" for _, text in ROWS)
    expected = [
        (
            doc_id,
            expected_retained_id(text),
            group_sizes[text or ""],
            doc_id == expected_retained_id(text),
            digest,
        )
        for doc_id, text in ROWS
        for digest in [hashlib.sha256((text or "").encode()).hexdigest()]
    ]
    docs = with_conflicting_columns(documents(spark, ROWS), "digest", "keep_id")
    assert Counter(
        map(tuple, mark_exact_duplicates(docs, counters).collect())
    ) == Counter(expected)


@pytest.mark.parametrize("counters", [2, 100])
def test_keeps_one_row_per_distinct_text(spark, counters):
    docs = with_conflicting_columns(
        documents(spark, ROWS), "_digest", "_keep_id", "_place"
    )
    deduplicated_df = drop_exact_duplicates(docs, counters)
    expected = Counter(
        expected_retained_id(text) for text in {text or "" for _, text in ROWS}
    )
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == expected


def test_handles_empty_input(spark):
    assert mark_exact_duplicates(documents(spark, [])).collect() == []
    assert drop_exact_duplicates(documents(spark, [])).collect() == []
