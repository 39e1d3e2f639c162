"""Arrow and NumPy helpers for processing batches of text within a task."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Kernels use tens of bytes of memory per input byte, so process batches in slices of this size.
SLICE_BYTES = 2 << 20


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated UTF-8 bytes and each text's byte offset."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets; the inverse of ``to_utf8_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def iter_slices(values: pa.Array, max_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``max_size`` text bytes or list elements, never splitting a value."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    sizes = pc.list_value_length(values) if is_list else pc.binary_length(values)
    offsets = lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1]
    starts = np.flatnonzero(np.diff(offsets // max_size, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(values)]))


def slice_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices with about ``max_bytes`` in the ``text`` column."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in iter_slices(batch["text"], max_bytes)
        )
        # Python workers are reused across tasks and would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def expand_spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` of all spans."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def chunk_texts(
    texts: pa.Array, find_boundaries: Callable
) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks, returning the chunk array and each text's offset into it.

    ``find_boundaries`` takes the output of ``to_utf8_buffers`` and returns a boolean mask of chunk
    starts, covering every byte except the first.
    """
    data, offsets = to_utf8_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = find_boundaries(data, offsets)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_utf8_buffers(data, boundaries), np.searchsorted(boundaries, offsets)


class KeyIndex:
    """A hash index over an array of integer keys that may contain duplicates."""

    def __init__(self, keys: np.ndarray):
        codes, distinct_keys = pd.factorize(keys)
        self._distinct = pd.Index(distinct_keys)
        self._rows = np.argsort(codes, kind="stable").astype(np.int32)
        self._offsets = lengths_to_offsets(np.bincount(codes)).astype(np.int32)

    def matches(self, probe_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the probe index and row index of every key match, ordered by probe index."""
        codes = self._distinct.get_indexer(probe_keys)
        probe_indices = np.flatnonzero(codes >= 0)
        starts = self._offsets[codes[probe_indices]]
        counts = self._offsets[codes[probe_indices] + 1] - starts
        return (
            np.repeat(probe_indices, counts),
            self._rows[expand_spans(starts, counts)],
        )


class ChunkCache:
    """Memoize an expensive function for each distinct text chunk.

    When the cache exceeds ``max_bytes``, it evicts the least frequently used half of its entries.
    Eviction affects performance but not results.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 24 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._chunks = pa.array([], pa.large_string())
        self._results = compute(self._chunks)
        self._uses = np.zeros(0, np.int32)

    def __call__(self, chunks: pa.Array) -> pa.Array:
        encoded = chunks.dictionary_encode()
        results = self._results_of(encoded.dictionary).take(encoded.indices)
        while self._chunks.nbytes + self._results.nbytes > self._max_bytes:
            retained = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
            self._chunks, self._results = self._chunks.take(
                retained
            ), self._results.take(retained)
            self._uses = self._uses[retained] // 2
        return results

    def _results_of(self, distinct_chunks: pa.Array) -> pa.Array:
        input_indices = (
            pc.index_in(self._chunks, distinct_chunks).fill_null(-1).to_numpy()
        )
        hit_indices = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[input_indices[hit_indices]] = hit_indices
        misses = distinct_chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(len(misses))
        self._results = pa.concat_arrays([self._results, self._compute(misses)])
        self._chunks = pa.concat_arrays([self._chunks, misses])
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[cache_indices] += 1
        return self._results.take(cache_indices)
