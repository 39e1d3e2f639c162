"""Detect verbatim or edited copies of benchmark items in documents.

A document is contaminated by an item if the word-level edit distance between the item and some
passage is at most ``edit_share`` of the item's length, ignoring case and punctuation.

Item-sized windows of each document are embedded by random walks, and windows that share an LSH
key with an item are verified by exact edit distance. There are no false positives, verbatim
copies are always found, and copies with the maximum allowed edits are found at the target recall.

Two lossless optimisations reduce the work. A passage close to a long item is close to one of its
chunks, so long items are indexed in chunks and verified in full. And an edit changes at most q
q-grams, so a window that shares too few q-grams with the items of its size is not embedded.

A small benchmark is broadcast as a single index. For a larger one, the executors materialise its
q-grams and keys as tables, which are joined with those of the documents. Both plans embed the
same windows and find the same matches.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    collect_set,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
)

from cardsieve.llm.arrays import KeyIndex, slice_batches, expand_spans
from cardsieve.llm.cgk import PADDING, WalkHasher, find_closest_passage
from cardsieve.llm.corpus import (
    document_key,
    broadcast_per_worker,
    sanitised_text,
    join_findings,
    exclude_documents,
)
from cardsieve.llm.sieve import split_by_bitmap
from cardsieve.llm.words import gram_hashes, split_words, word_positions
from cardsieve.operators.joins import lookup_join
from cardsieve.workspace import materialise_as_parquet

_WINDOW_WORDS = 64
_GRAM_WORDS = 3
# Overhead added to each item's text size, which bounds the number of items per block.
_ITEM_BYTES = 64
_MATCH_FIELDS = {
    "item_id": "bigint",
    "edits": "bigint",
    "start": "bigint",
    "end": "bigint",
}


class SearchConfig(NamedTuple):
    """Edit distance threshold and target recall for the contamination search.

    A benchmark of up to ``block_bytes`` in total is indexed as one block and broadcast to avoid
    shuffling the documents. A larger one is searched with joins, with identical results.
    """

    edit_share: float = 0.2
    target_recall: float = 0.98
    block_bytes: int = 2 << 20
    seed: int = 42

    def edits_for(self, num_words: int) -> int:
        return math.floor(self.edit_share * num_words + 1e-9)

    def gram_words_for(self, num_words: int) -> int:
        return min(_GRAM_WORDS, num_words // (self.edits_for(num_words) + 1))

    def validate(self) -> None:
        if not (0 <= self.edit_share < 1 and 0 < self.target_recall < 1):
            raise ValueError("edit_share and target_recall must lie between 0 and 1")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Add ``contaminated`` and ``matches`` columns, given a benchmark of ``item_id`` and ``text``.

    There is one match per item found, with its ``item_id``, the ``edits`` of the closest passage,
    and that passage's ``start`` and exclusive ``end`` as zero-based character offsets. Items
    without words match nothing, duplicate items count once, and duplicate document rows get the
    same result.
    """
    match_rows = _find_matches(docs, benchmark, search)
    matches_by_doc = match_rows.groupBy("document").agg(
        sort_array(collect_set(struct(*_MATCH_FIELDS)))
    )

    def build_struct(matches: Column) -> Column:
        matches_or_empty = coalesce(matches, array())
        return struct(
            matches.isNotNull().alias("contaminated"), matches_or_empty.alias("matches")
        )

    return join_findings(docs, matches_by_doc, build_struct)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag as contaminated."""
    return exclude_documents(
        docs, _find_matches(docs, benchmark, search).select("document")
    )


class _WindowSearch(NamedTuple):
    """Sliding-window search for items, or item chunks, of ``length`` words."""

    length: int
    edits: int
    gram_words: int
    hasher: WalkHasher

    def grams(self, chunks: np.ndarray) -> np.ndarray:
        """Return the distinct q-gram hashes of the chunks."""
        hashes = gram_hashes(chunks.ravel(), self.gram_words)
        positions = np.arange(len(hashes)) % self.length
        return np.unique(hashes[positions <= self.length - self.gram_words])

    def starts(self, hits: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the possible starts of passages containing enough of the q-grams at ``hits``."""
        min_hits = self.length + 1 - self.gram_words * (self.edits + 1)
        ends = hits[min_hits - 1 :] + self.gram_words
        latest = hits[: len(ends)]
        text_starts = offsets[np.searchsorted(offsets, ends) - 1]
        earliest = np.maximum(ends - self.length - self.edits, text_starts)
        earliest, latest = earliest[earliest <= latest], latest[earliest <= latest]
        earliest[1:] = np.maximum(earliest[1:], latest[:-1] + 1)
        return expand_spans(earliest, latest - earliest + 1)

    def keys(
        self, symbols: np.ndarray, offsets: np.ndarray, hits: np.ndarray
    ) -> Iterator[tuple]:
        """Yield batches of (text indices, starts, LSH keys) for the windows around ``hits``."""
        starts = self.starts(hits, offsets)
        for batch_offset in range(0, len(starts), self.hasher.rows_at_once):
            batch_starts = starts[
                batch_offset : batch_offset + self.hasher.rows_at_once
            ]
            text_indices = np.searchsorted(offsets, batch_starts, "right") - 1
            positions = batch_starts[:, None] + np.arange(self.length)
            in_bounds = positions < offsets[text_indices + 1, None]
            keys = self.hasher.keys(
                np.where(in_bounds, symbols.take(positions, mode="clip"), PADDING)
            )
            yield text_indices, batch_starts, keys


@lru_cache(_WINDOW_WORDS)
def _windows(length: int, search: SearchConfig) -> _WindowSearch:
    max_edits = search.edits_for(length)
    hasher = WalkHasher.for_recall(length, max_edits, search.target_recall, search.seed)
    return _WindowSearch(length, max_edits, search.gram_words_for(length), hasher)


def _hash_words(texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts)
    return np.split(words.hashes(), words.offsets[1:-1])


def _group_parts_by_length(
    items: list[np.ndarray], search: SearchConfig
) -> Iterator[tuple]:
    """Split items into chunks and yield (window search, item indices, chunks) per chunk length."""
    chunks_by_length = defaultdict(list)
    for item_idx, item in enumerate(items):
        if len(item):
            for chunk in np.array_split(item, math.ceil(len(item) / _WINDOW_WORDS)):
                chunks_by_length[len(chunk)].append((item_idx, chunk))
    for length, entries in chunks_by_length.items():
        yield _windows(length, search), *map(np.array, zip(*entries))


def _verify_candidate(
    item: np.ndarray, text: np.ndarray, starts: np.ndarray, search: SearchConfig
) -> tuple:
    """Return (edits, start, end) of the closest passage around the windows at ``starts``."""
    max_length = len(item) + search.edits_for(len(item))
    passages = []
    for cluster in np.split(
        starts, np.flatnonzero(np.diff(starts) > 3 * max_length) + 1
    ):
        offset = max(cluster[0] - max_length, 0)
        edits, start, end = find_closest_passage(
            item, text[offset : cluster[-1] + 2 * max_length]
        )
        passages.append((edits, offset + start, offset + end))
    return min(passages)


class _WindowIndex(NamedTuple):
    """LSH index over the chunks of one length, with the item index of each chunk."""

    windows: _WindowSearch
    keys: KeyIndex
    items: np.ndarray

    def collisions(
        self, symbols: np.ndarray, offsets: np.ndarray, hits: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, item index, start) for each window that shares a key with an item."""
        for text_indices, starts, keys in self.windows.keys(symbols, offsets, hits):
            windows, chunks = (
                indices // keys.shape[1] for indices in self.keys.matches(keys.ravel())
            )
            items, windows = np.divmod(
                np.unique(self.items[chunks] * len(starts) + windows), len(starts)
            )
            yield from zip(
                text_indices[windows].tolist(), items.tolist(), starts[windows].tolist()
            )


class BenchmarkIndex:
    """In-memory index over one block of benchmark items, for searching batches of texts."""

    def __init__(self, items: pa.Array, search: SearchConfig = SearchConfig()):
        search.validate()
        self._search = search
        self._items = _hash_words(items)
        self._tables = {}
        grams_by_size = defaultdict(list)
        for windows, item_indices, chunks in _group_parts_by_length(
            self._items, search
        ):
            keys = KeyIndex(windows.hasher.keys(chunks).ravel())
            hashes = windows.grams(chunks)
            self._tables[windows.length] = _WindowIndex(windows, keys, item_indices)
            grams_by_size[windows.gram_words].append(
                [hashes, np.full(len(hashes), windows.length)]
            )
        self._grams = {}
        for size, entries in grams_by_size.items():
            hashes, lengths = np.hstack(entries)
            self._grams[size] = KeyIndex(hashes), lengths.astype(np.int8)

    def search(self, texts: pa.Array) -> list[tuple[int, int, int, int, int]]:
        """Return each match as (text index, item index, edits, start, end)."""
        words = split_words(texts)
        symbols, offsets = words.hashes(), words.offsets
        candidates = defaultdict(list)
        for size, (index, lengths) in self._grams.items():
            hits, rows = index.matches(gram_hashes(symbols, size))
            hit_lengths = lengths[rows]
            for length in np.unique(hit_lengths).tolist():
                table = self._tables[length]
                table_hits = hits[hit_lengths == length]
                for text_idx, item_idx, start in table.collisions(
                    symbols, offsets, table_hits
                ):
                    candidates[text_idx, item_idx].append(start - offsets[text_idx])

        matches, position_cache = [], {}
        for (text_idx, item_idx), starts in sorted(candidates.items()):
            text_symbols = symbols[offsets[text_idx] : offsets[text_idx + 1]]
            edits, start, end = _verify_candidate(
                self._items[item_idx], text_symbols, np.sort(starts), self._search
            )
            if edits <= self._search.edits_for(len(self._items[item_idx])):
                if text_idx not in position_cache:
                    position_cache = {text_idx: word_positions(texts[text_idx].as_py())}
                word_starts, word_ends = position_cache[text_idx]
                matches.append(
                    (
                        text_idx,
                        item_idx,
                        edits,
                        int(word_starts[start]),
                        int(word_ends[end - 1]),
                    )
                )
        return matches


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, search: SearchConfig
) -> DataFrame:
    """Return one row per match, with the document key in ``document``."""
    search.validate()
    items = benchmark.select(
        col("item_id").cast("bigint"), sanitised_text().alias("text")
    ).distinct()
    items = materialise_as_parquet(
        items.withColumn("item", monotonically_increasing_id()), "benchmark"
    )
    total_bytes = items.agg(F.sum(octet_length("text") + _ITEM_BYTES)).first()[0] or 0
    texts = docs.select(
        document_key().alias("document"), sanitised_text().alias("text")
    )
    if total_bytes <= search.block_bytes:
        return _search_block(texts, items.toArrow(), search)
    return _search_by_joins(texts, items, search)


def _search_block(texts: DataFrame, items: pa.Table, search: SearchConfig) -> DataFrame:
    ids, passages = (items[name].combine_chunks() for name in ("item_id", "text"))
    block = ids, BenchmarkIndex(passages, search)
    block_broadcast = broadcast_per_worker(texts.sparkSession, lambda: block)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, index = block_broadcast.value
        for docs in slice_batches(batches):
            if matches := index.search(docs["text"]):
                text_indices, item_indices, *details = map(pa.array, zip(*matches))
                columns = [
                    docs["document"].take(text_indices),
                    item_ids.take(item_indices),
                    *details,
                ]
                yield pa.record_batch(columns, names=["document", *_MATCH_FIELDS])

    fields = ", ".join(
        f"{name} {data_type}" for name, data_type in _MATCH_FIELDS.items()
    )
    return texts.mapInArrow(
        search_partition, f"{texts.select('document').schema.toDDL()}, {fields}"
    )


def _search_by_joins(
    texts: DataFrame, items: DataFrame, search: SearchConfig
) -> DataFrame:
    """Run the steps of ``BenchmarkIndex.search`` with a join in place of each index lookup."""
    item_grams = _apply_kernel(
        items, partial(_item_grams, search), [], ["key", "lengths"]
    )
    grams = materialise_as_parquet(
        item_grams.groupBy("key").agg(bit_or("lengths").alias("lengths")), "grams"
    )
    chunk_lengths = _decode_length_mask(grams.agg(bit_or("lengths")).first()[0] or 0)
    sizes = {search.gram_words_for(length) for length in chunk_lengths}
    text_grams = _apply_kernel(
        texts, partial(_text_grams, sizes), ["document"], ["place", "key"]
    )
    hits = sort_array(collect_set(struct("place", "lengths"))).alias("hits")
    hits_by_doc = _join_with_prefilter(text_grams, grams).groupBy("document").agg(hits)
    candidate_docs = texts.join(hits_by_doc, "document").dropDuplicates(["document"])
    candidate_docs = materialise_as_parquet(candidate_docs, "suspects")

    item_keys = materialise_as_parquet(
        _apply_kernel(items, partial(_item_keys, search), ["item"], ["key"]),
        "item_keys",
    )
    window_keys = _apply_kernel(
        candidate_docs, partial(_window_keys, search), ["document"], ["start", "key"]
    )
    starts = sort_array(collect_set("start")).alias("starts")
    candidates = (
        _join_with_prefilter(window_keys, item_keys)
        .groupBy("document", "item")
        .agg(starts)
    )
    candidates = materialise_as_parquet(candidates, "candidates")

    # Even a few items can be too long to broadcast.
    passages = items.withColumnRenamed("text", "passage")
    pairs = lookup_join(
        candidates, passages, "item", spread_by="document", broadcast_rows=0
    )
    pairs = pairs.join(candidate_docs.drop("hits"), "document")
    verify = partial(_verify_pairs, search)
    return _apply_kernel(
        pairs, verify, ["document", "item_id"], ["edits", "start", "end"]
    )


def _join_with_prefilter(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join on ``key``, prefiltering with a bitmap (keys as ids) to avoid shuffling most misses."""
    ids = lookup.select(col("key").alias("doc_id"))
    _, candidates = split_by_bitmap(
        df.withColumnRenamed("key", "doc_id"), ids, lookup.count()
    )
    candidates = materialise_as_parquet(
        candidates.withColumnRenamed("doc_id", "key"), "text_keys"
    )
    return lookup_join(candidates, lookup, "key", spread_by="document")


def _apply_kernel(
    df: DataFrame, kernel: Callable, passthrough_cols: list[str], new_cols: list[str]
) -> DataFrame:
    """Apply a kernel that yields row indices into its batch and integer arrays for ``new_cols``."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            for row_indices, *values in kernel(batch):
                columns = [
                    *(batch[name].take(row_indices) for name in passthrough_cols),
                    *map(pa.array, values),
                ]
                yield pa.record_batch(columns, names=[*passthrough_cols, *new_cols])

    fields = (lit(None).cast("bigint").alias(name) for name in new_cols)
    return df.mapInArrow(
        process_partition, df.select(*passthrough_cols, *fields).schema
    )


def _decode_length_mask(mask: int) -> list[int]:
    return [bit + 1 for bit in range(_WINDOW_WORDS) if mask >> bit & 1]


def _item_grams(search: SearchConfig, items: pa.RecordBatch) -> Iterator[tuple]:
    """Yield q-gram hashes, each with a bitmask in which bit ``length - 1`` marks its chunk length."""
    for windows, _, chunks in _group_parts_by_length(
        _hash_words(items["text"]), search
    ):
        hashes = windows.grams(chunks)
        yield None, hashes, np.ones_like(hashes) << (windows.length - 1)


def _item_keys(search: SearchConfig, items: pa.RecordBatch) -> Iterator[tuple]:
    for windows, item_indices, chunks in _group_parts_by_length(
        _hash_words(items["text"]), search
    ):
        yield item_indices.repeat(windows.hasher.keys_per_row), windows.hasher.keys(
            chunks
        ).ravel()


def _text_grams(sizes: set[int], docs: pa.RecordBatch) -> Iterator[tuple]:
    words = split_words(docs["text"])
    symbols = words.hashes()
    text_indices = words.owners()
    for size in sizes:
        hashes = gram_hashes(symbols, size)
        positions = np.flatnonzero(
            text_indices[: len(hashes)] == text_indices[size - 1 :]
        )
        yield text_indices[positions], positions - words.offsets[
            text_indices[positions]
        ], hashes[positions]


def _window_keys(search: SearchConfig, docs: pa.RecordBatch) -> Iterator[tuple]:
    words = split_words(docs["text"])
    symbols, offsets = words.hashes(), words.offsets
    positions, masks = (field.to_numpy() for field in docs["hits"].flatten().flatten())
    positions = positions + offsets[:-1].repeat(docs["hits"].value_lengths().to_numpy())
    for length in _decode_length_mask(np.bitwise_or.reduce(masks)):
        hits = positions[masks >> (length - 1) & 1 == 1]
        for text_indices, starts, keys in _windows(length, search).keys(
            symbols, offsets, hits
        ):
            num_keys = keys.shape[1]
            yield text_indices.repeat(num_keys), (
                starts - offsets[text_indices]
            ).repeat(num_keys), keys.ravel()


def _verify_pairs(search: SearchConfig, pairs: pa.RecordBatch) -> Iterator[tuple]:
    matches = []
    for row_idx, (item, text) in enumerate(
        zip(_hash_words(pairs["passage"]), _hash_words(pairs["text"]))
    ):
        edits, start, end = _verify_candidate(
            item, text, pairs["starts"][row_idx].values.to_numpy(), search
        )
        if edits <= search.edits_for(len(item)):
            word_starts, word_ends = word_positions(pairs["text"][row_idx].as_py())
            matches.append(
                (row_idx, edits, int(word_starts[start]), int(word_ends[end - 1]))
            )
    if matches:
        yield tuple(np.array(matches).T)
