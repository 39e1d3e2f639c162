"""Compressed storage for a tokenized corpus, with random access to individual documents.

Each document is one frame of a seekable Zstandard file, holding its token ids as little-endian
unsigned 16-bit integers, or 32-bit if the vocabulary requires it. The file's catalogue maps each
frame to its document. A Parquet table, ``manifest``, lists the files in document order with each
file's start offset in the corpus's token stream.

Tasks write directly to shared storage, using file names unique to each attempt, and the manifest
is written last. Orphan files from a lost executor are not in the manifest and are never read.
"""

import io
import re
import uuid
from collections.abc import Collection, Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from cardsieve.folders import Folder
from cardsieve.llm.arrays import slice_batches, build_list_array, lengths_to_offsets
from cardsieve.llm.byte_bpe import TokenEncoder
from cardsieve.llm.corpus import broadcast_per_worker, read_vocabulary, sanitised_text
from cardsieve.llm.seekable import FrameReader, FrameWriter
from cardsieve.operators.ranking import add_running_totals
from cardsieve.workspace import materialise_as_parquet

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKENS_PER_FILE = 1 << 26

_DOCS_PER_FILE = 1 << 19
_TOKENS_PER_BATCH = 1 << 20
_CATALOGUE_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_MANIFEST_SCHEMA = (
    "file_no long, name string, first_id long, last_id long, n_docs long, n_tokens long"
)


def write_token_files(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, write in ``doc_id`` order and return the manifest.

    ``path`` must not already contain a corpus. An empty text is encoded as just ``end_id``. Null
    ids sort first, ties are broken by text hash, and duplicate rows are preserved. A file is closed
    after the document that brings it to ``tokens_per_file``.
    """
    spark = docs.sparkSession
    folder = Folder(docs.sparkSession, path)
    if (folder / "manifest").exists():
        raise FileExistsError(f"{folder} already holds a corpus")
    tokens_uri = (folder / "tokens").create().uri()
    vocabulary = read_vocabulary(tokenizer_path, DEFAULT_TOKENIZER)
    encoder = broadcast_per_worker(spark, lambda: TokenEncoder(vocabulary))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_docs = _encode_documents(batches, encoder.value, end_id)
        for file_no, first_doc in zip(
            count(TaskContext.get().partitionId() << 32), encoded_docs
        ):
            yield _write_file(
                tokens_uri, file_no, chain([first_doc], encoded_docs), tokens_per_file
            )

    texts = docs.select(col("doc_id").cast("bigint"), sanitised_text().alias("text"))
    # The hash spreads a skewed id across partitions and keeps texts out of range boundary sampling.
    sort_keys = "doc_id", xxhash64("text")
    ordered = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    files = materialise_as_parquet(
        ordered.mapInArrow(write_partition, _MANIFEST_SCHEMA), "token-files"
    )
    manifest = add_running_totals(files, [], "file_no", ["n_tokens"]).select(
        *files.columns, (col("n_tokens_running") - col("n_tokens")).alias("start")
    )
    with (folder / "manifest").staged() as staging_dir:
        manifest.write.parquet(staging_dir.path)
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        str(Folder(spark, path) / "manifest")
    )


def read_token_files(
    spark: SparkSession,
    path: str,
    doc_ids: Collection[int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for ``doc_ids``, or for all documents.

    ``start`` is the document's token offset in the corpus. Token ids are returned as an array, or
    as little-endian 32-bit binary if ``packed``. Only files whose id range covers a requested id
    are opened, and only the requested frames are decompressed; unknown ids are ignored. A frame
    checksum mismatch fails the job.
    """
    tokens_uri = (Folder(spark, path) / "tokens").uri()
    requested_ids = (
        None if doc_ids is None else np.unique(np.fromiter(doc_ids, np.int64))
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            if requested_ids is None or _may_contain_ids(entry, requested_ids):
                yield from _read_file(tokens_uri, entry, requested_ids, packed)

    manifest = read_manifest(spark, path)
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, schema
    )


def _encode_documents(
    batches: Iterator[pa.RecordBatch], encoder: TokenEncoder, end_id: int
) -> Iterator[tuple[int | None, np.ndarray]]:
    dtype = "<u2" if max(encoder.largest_id, end_id) < 1 << 16 else "<u4"
    for batch in slice_batches(batches):
        token_ids, offsets = encoder.encode(batch["text"])
        terminated_ids = np.insert(token_ids, offsets[1:], end_id).astype(dtype)
        starts = offsets[1:-1] + np.arange(1, len(batch))
        yield from zip(batch["doc_id"].to_pylist(), np.split(terminated_ids, starts))


def _write_file(
    tokens_uri: str, file_no: int, encoded_docs: Iterator[tuple], tokens_per_file: int
) -> pa.RecordBatch:
    """Write documents until the file is full, and return its manifest entry."""
    file_system, folder = _resolve_file_system(tokens_uri)
    name = f"{file_no:016x}-{uuid.uuid4().hex}.zst"
    catalogue, num_tokens = [], 0
    with file_system.open_output_stream(
        f"{folder}/{name}", None, buffer_size=1 << 20
    ) as file:
        writer = FrameWriter(file)
        for doc_id, token_ids in encoded_docs:
            writer.add(token_ids.tobytes())
            catalogue.append((doc_id or 0, doc_id is not None, len(token_ids)))
            num_tokens += len(token_ids)
            if num_tokens >= tokens_per_file or len(catalogue) == _DOCS_PER_FILE:
                break
        writer.finish(np.array(catalogue, _CATALOGUE_DTYPE).tobytes())
    non_null_ids = [doc_id for doc_id, has_id, _ in catalogue if has_id] or [None]
    return pa.record_batch(
        {
            "file_no": [file_no],
            "name": [name],
            "first_id": pa.array(non_null_ids[:1], pa.int64()),
            "last_id": pa.array(non_null_ids[-1:], pa.int64()),
            "n_docs": [len(catalogue)],
            "n_tokens": [num_tokens],
        }
    )


def _may_contain_ids(entry: dict, requested_ids: np.ndarray) -> bool:
    first, last = entry["first_id"], entry["last_id"]
    return first is not None and requested_ids.searchsorted(
        first
    ) < requested_ids.searchsorted(last, "right")


def _read_file(
    tokens_uri: str, entry: dict, requested_ids: np.ndarray | None, packed: bool
) -> Iterator[pa.RecordBatch]:
    file_system, folder = _resolve_file_system(tokens_uri)
    with file_system.open_input_file(f"{folder}/{entry['name']}") as file:
        # Buffer full scans to avoid one remote storage request per document.
        reader = FrameReader(
            io.BufferedReader(file, 4 << 20) if requested_ids is None else file
        )
        catalogue = np.frombuffer(reader.catalogue(), _CATALOGUE_DTYPE)
        lengths = catalogue["n_tokens"].astype(np.int64)
        starts = lengths_to_offsets(lengths)
        selected = np.arange(len(catalogue))
        if requested_ids is not None:
            selected = selected[
                catalogue["has_id"] & np.isin(catalogue["doc_id"], requested_ids)
            ]
        batch_boundaries = (
            np.flatnonzero(np.diff(starts[selected] // _TOKENS_PER_BATCH)) + 1
        )
        for rows in filter(len, np.split(selected, batch_boundaries)):
            token_ids = [
                _unpack_token_ids(reader.frame(row), lengths[row]) for row in rows
            ]
            if packed:
                column = pa.array(
                    [doc_tokens.tobytes() for doc_tokens in token_ids], pa.binary()
                )
            else:
                column = build_list_array(
                    np.concatenate(token_ids), lengths_to_offsets(lengths[rows])
                )
            doc_ids = pa.array(
                catalogue["doc_id"][rows], mask=~catalogue["has_id"][rows]
            )
            yield pa.record_batch(
                [doc_ids, entry["start"] + starts[rows], lengths[rows], column],
                names=["doc_id", "start", "n_tokens", "ids"],
            )


def _unpack_token_ids(content: bytes, num_tokens: int) -> np.ndarray:
    return np.frombuffer(content, f"<u{len(content) // num_tokens}").astype("<i4")


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path, mapping s3a and s3n to s3."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
