"""Corpus-wide deduplication of lines or paragraphs.

Each text unit is normalised and hashed, the digests are grouped across the corpus, and all but
the first occurrence of each are removed from their documents. A passage pasted into the middle of
a line leaves that line unique, so sentences are also hashed by default. Non-blank lines and
paragraphs are deduplicated regardless of length. Removing a sentence breaks up an otherwise
unique line, so sentences must be at least 40 characters long.

Each task deduplicates within its batches first. Only the first occurrence of a digest in a batch
is shuffled by digest, so a line shared by most documents does not cause skew.
"""

import re
import unicodedata
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    collect_set,
    isnotnull,
    lit,
    rank,
    when,
)

from cardsieve.llm.corpus import document_key, sanitised_text, join_findings
from cardsieve.workspace import materialise_as_parquet

_REMOVAL_SCHEMA = (
    "text string, removed_spans array<struct<start: int, end: int>>, removed_chars int"
)
_REMOVAL_ARROW_TYPE = pa.struct(
    {
        "text": pa.string(),
        "removed_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
        "removed_chars": pa.int32(),
    }
)
_OCCURRENCES_PER_BATCH = 1 << 16


class TextUnit(NamedTuple):
    """A deduplication unit: its delimiter regex and whether its trailing line break is removed too.

    Units shorter than ``min_chars`` after normalisation are skipped at this granularity.
    """

    ending: str
    min_chars: int
    takes_line_break: bool = True


PARAGRAPHS = TextUnit(r"\n\s*\n", 1)
LINES = TextUnit(r"\n", 1)
SENTENCES = TextUnit(r"[.!?][ \t]+|[。！？\n]", 40, takes_line_break=False)


def remove_repeated_units(
    docs: DataFrame,
    units: Sequence[TextUnit] = (LINES, SENTENCES),
    priority: Column | None = None,
) -> DataFrame:
    """Remove duplicate units from ``text``, and add ``removed_spans`` and ``removed_chars``.

    Spans are sorted, disjoint, zero-based and end-exclusive character ranges in the original text.
    Occurrences are ranked by the optional integer ``priority``, then by ``doc_id``, both ascending
    with nulls last, and then by offset. Different texts with the same id are ordered by hash.
    Duplicate rows are treated as one document and get the same result. All rows are kept, even if
    their entire text is removed, and null texts stay null.
    """
    priority_col = lit(0) if priority is None else coalesce(priority, lit(2**63 - 1))
    texts = docs.select(
        priority_col.cast("bigint").alias("priority"),
        document_key().alias("document"),
        sanitised_text().alias("text"),
    )
    schema = f"{texts.drop('text').schema.toDDL()}, start int, end int, digest binary"
    occurrences = materialise_as_parquet(
        texts.mapInArrow(lambda batches: _extract_occurrences(batches, units), schema),
        "occurrences",
    )
    digest_window = Window.partitionBy("digest").orderBy(
        "priority", "document", "start"
    )
    cross_batch_duplicates = (
        occurrences.filter("digest IS NOT NULL")
        .withColumn("place", rank().over(digest_window))
        .filter("place > 1")
        .drop("place")
    )
    duplicates = cross_batch_duplicates.unionByName(
        occurrences.filter("digest IS NULL")
    )
    spans = duplicates.groupBy("document").agg(collect_set(array("start", "end")))
    remove_spans_udf = arrow_udf(_remove_spans_batch, _REMOVAL_SCHEMA)
    text = when(isnotnull("text"), sanitised_text())
    return join_findings(
        docs, spans, lambda doc_spans: remove_spans_udf(text, doc_spans)
    )


def normalise(text: str) -> str:
    """Apply NFKC normalisation and case folding, then trim and collapse whitespace."""
    return " ".join(unicodedata.normalize("NFKC", text).casefold().split())


def _extract_occurrences(
    batches: Iterator[pa.RecordBatch], units: Sequence[TextUnit]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per unit, with a null digest if it occurred earlier in the same batch."""
    for batch in batches:
        sort_keys = pa.Table.from_batches([batch.drop_columns("text")]).flatten()
        order = pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
        seen, occurrences, previous_key = set(), [], None
        for row_index, sort_key in zip(
            order.to_pylist(), sort_keys.take(order).to_pylist()
        ):
            if sort_key != previous_key:
                for (start, digest), end in _hash_units(
                    batch["text"][row_index].as_py(), units
                ):
                    occurrences.append(
                        (row_index, start, end, None if digest in seen else digest)
                    )
                    seen.add(digest)
            previous_key = sort_key
            if len(occurrences) >= _OCCURRENCES_PER_BATCH:
                yield _build_occurrence_batch(batch, occurrences)
                occurrences = []
        if occurrences:
            yield _build_occurrence_batch(batch, occurrences)


def _hash_units(
    text: str, units: Sequence[TextUnit]
) -> list[tuple[tuple[int, bytes], int]]:
    """Return ``((start, digest), end)`` for each unit. A single-sentence line is listed once."""
    ends = {}
    for delimiter, min_chars, includes_line_break in units:
        boundaries = [
            0,
            *(match.end() for match in re.finditer(delimiter, text)),
            len(text),
        ]
        for start, end in pairwise(boundaries):
            unit = (
                text[start:end]
                if includes_line_break
                else text[start:end].rstrip("\r\n")
            )
            if len(normalised := normalise(unit)) >= min_chars:
                key = start, xxhash.xxh3_128_digest(normalised.encode())
                ends[key] = max(start + len(unit), ends.get(key, 0))
    return sorted(ends.items())


def _build_occurrence_batch(
    docs: pa.RecordBatch, occurrences: list[tuple]
) -> pa.RecordBatch:
    row_indices, starts, ends, digests = zip(*occurrences)
    return (
        docs.drop_columns("text")
        .take(pa.array(row_indices))
        .append_column("start", pa.array(starts, pa.int32()))
        .append_column("end", pa.array(ends, pa.int32()))
        .append_column("digest", pa.array(digests, pa.binary()))
    )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = (
        _remove_spans(text.as_py(), doc_spans.as_py() or [])
        for text, doc_spans in zip(texts, spans)
    )
    return pa.array(results, _REMOVAL_ARROW_TYPE, size=len(texts))


def _remove_spans(text: str | None, spans: list[list[int]]) -> tuple:
    """Merge overlapping or adjacent spans and remove them from the text.

    Return the remaining text, the merged spans and the number of characters removed.
    """
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    if merged:
        gaps = pairwise([(0, 0), *merged, (len(text), len(text))])
        text = "".join(
            text[prev_span[1] : next_span[0]] for prev_span, next_span in gaps
        )
    return text, merged, sum(end - start for start, end in merged)
