"""SentencePiece n-best encoding of whole texts, and decoding.

A segmentation's score is the sum of its pieces' log probabilities. Unigram models provide these
directly. BPE models only have merge ranks, which are converted to probabilities using Zipf's law;
the best segmentation is valid input for the model, but may differ from greedy BPE merging.

A text can be split between any two bytes that are never adjacent in a piece, so its lattice
decomposes into roughly word-sized chunks, and the forward Viterbi pass runs once per distinct
chunk. The n-best paths can differ from the best path only in the n - 1 chunks with the smallest
score gap to their second-best path. The backward A* search runs over those chunks, which makes it
exact for texts of any length.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col
from sentencepiece import SentencePieceProcessor

from cardsieve.llm.arrays import (
    ChunkCache,
    to_code_points,
    chunk_texts,
    slice_batches,
    build_list_array,
    lengths_to_offsets,
    iter_slices,
    to_utf8_buffers,
)
from cardsieve.llm.corpus import broadcast_per_worker, read_vocabulary, sanitised_text
from cardsieve.llm.lattice import Lattice, PieceTrie

DEFAULT_MODEL = "piece_bpe_32k.model"
N_BEST = 4

# SentencePiece's whitespace marker, and the decoded text and score penalty of its unknown piece.
_SPACE_MARK = "▁"
_UNKNOWN_TEXT = " ⁇ "
_UNKNOWN_PENALTY = 10.0

# Text size limits for one lattice, and for all segmentations held in memory at once.
_LATTICE_BYTES = 1 << 17
_SEGMENTED_BYTES = 3 << 20


def encode_n_best(
    docs: DataFrame, n_best: int = N_BEST, model_path: str | None = None
) -> DataFrame:
    """Encode each text into its n-best segmentations, returning one row per segmentation.

    The columns are ``doc_id``, ``rank`` (1-based), ``score``, ``ids`` and ``round_trip``.
    ``round_trip`` is true if the ids decode to the original text, which holds unless the model
    normalises it or lacks byte fallback. A text with fewer than ``n_best`` segmentations produces
    fewer rows; an empty text produces one row with no ids. Ties are ordered deterministically, and
    identical texts get identical results. Other columns are dropped, and no shuffle is needed.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    codec = _broadcast_codec(docs.sparkSession, model_path)

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, max(1, _SEGMENTED_BYTES // n_best)):
            segmentations = codec.value.segment(batch["text"], n_best)
            yield segmentations.set_column(
                0, "doc_id", batch["doc_id"].take(segmentations["row"])
            )

    texts = docs.select(col("doc_id").cast("bigint"), sanitised_text().alias("text"))
    schema = "doc_id bigint, rank int, score double, ids array<int>, round_trip boolean"
    return texts.mapInArrow(segment_batches, schema)


def decode_pieces(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode the ``ids`` column into a ``text`` column.

    A null array decodes to an empty string, and control pieces are skipped. Null or
    out-of-vocabulary ids decode to ' ⁇ ', and invalid UTF-8 byte pieces to U+FFFD.
    """
    codec = _broadcast_codec(df.sparkSession, model_path)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [codec.value.decode(ids[row_slice]) for row_slice in iter_slices(ids)]
        )

    return df.withColumn("text", decode(coalesce("ids", array().cast("array<int>"))))


class PieceCodec:
    """Segments and decodes batches of texts with one serialised SentencePiece model."""

    def __init__(self, model_proto: bytes):
        self._model = processor = SentencePieceProcessor(model_proto=model_proto)
        self._unknown = processor.unk_id()
        self._adds_space = processor.normalize("a").startswith(_SPACE_MARK)
        self._byte_ids = np.full(256, self._unknown, np.int32)
        piece_bytes, normal_pieces = [], {}
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                piece_bytes.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[piece_bytes[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                piece_bytes.append(
                    _UNKNOWN_TEXT.encode() if piece_id == self._unknown else b""
                )
            else:
                piece_bytes.append(piece.encode())
                if not processor.is_unused(piece_id):
                    normal_pieces[piece] = piece_id
        self._spellings = pa.array(piece_bytes, pa.large_binary())
        self.trie = PieceTrie(
            normal_pieces, _log_probabilities(processor, normal_pieces), self._unknown
        )

        self._separates = np.ones((256, 256), bool)
        self._separates[:, 0x80:0xC0] = False
        for pair in {
            pair for piece in normal_pieces for pair in pairwise(piece.encode())
        }:
            self._separates[pair] = False
        self._memo = ChunkCache(self._best_of_chunks)

    def segment(self, texts: pa.Array, n_best: int) -> pa.RecordBatch:
        """Return the n-best segmentations of each text, with the text's index in ``row``."""
        normalised = pa.array(
            map(self._normalise, texts.to_pylist()), pa.large_string()
        )
        chunks, chunk_offsets = chunk_texts(normalised, self._cuts)
        best_ids, scores, gaps = self._memo(chunks).flatten()
        ids = best_ids.values.to_numpy()
        id_offsets = best_ids.offsets.to_numpy()
        best_scores = np.diff(np.append(0, np.cumsum(scores.to_numpy()))[chunk_offsets])

        gaps = gaps.to_numpy()
        candidate_chunks = [
            a + _smallest_indices(gaps[a:b], n_best - 1)
            for a, b in pairwise(chunk_offsets.tolist())
        ]
        lattice, code_points = self._lattice(
            chunks.take(np.concatenate(candidate_chunks))
        )
        row_indices = []
        ranks = []
        path_scores = []
        paths = []
        first_chunk = 0
        for row_index, chunk_indices in enumerate(candidate_chunks):
            nodes = lattice.offsets[
                first_chunk : first_chunk + len(chunk_indices) + 1
            ].tolist()
            first_chunk += len(chunk_indices)
            bounds = zip(
                [chunk_offsets[row_index], *(chunk_indices + 1)],
                [*chunk_indices, chunk_offsets[row_index + 1]],
            )
            fixed_parts = [
                ids[id_offsets[start] : id_offsets[stop]] for start, stop in bounds
            ]
            best_paths = lattice.best_paths(nodes[0], nodes[-1], n_best)
            for rank, (score_gap, piece_ids, starts) in enumerate(best_paths, 1):
                path_ids, path_offsets = self._spell(
                    np.array(piece_ids), np.array(starts), code_points, nodes
                )
                parts = fixed_parts[:1]
                for (start, stop), fixed_part in zip(
                    pairwise(path_offsets.tolist()), fixed_parts[1:]
                ):
                    parts += path_ids[start:stop], fixed_part
                row_indices.append(row_index)
                ranks.append(rank)
                path_scores.append(best_scores[row_index] - score_gap)
                paths.append(np.concatenate(parts))

        encoded = build_list_array(
            np.concatenate(paths), lengths_to_offsets([len(path) for path in paths])
        )
        round_trip = pc.equal(self.decode(encoded), texts.take(row_indices))
        return pa.record_batch(
            [
                row_indices,
                pa.array(ranks, pa.int32()),
                path_scores,
                encoded,
                round_trip,
            ],
            names=["row", "rank", "score", "ids", "round_trip"],
        )

    def decode(self, encoded: pa.ListArray) -> pa.Array:
        ids = encoded.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._spellings)), ids, self._unknown)
        data, offsets = to_utf8_buffers(self._spellings.take(ids))
        bounds = offsets[
            lengths_to_offsets(encoded.value_lengths().to_numpy())
        ].tolist()
        texts = (
            str(data[start:end], "utf-8", "replace") for start, end in pairwise(bounds)
        )
        prefix = " " if self._adds_space else ""
        return pa.array([text.removeprefix(prefix) for text in texts], pa.string())

    def _normalise(self, text: str) -> str:
        """Apply the model's normalisation and replace its whitespace markers with spaces.

        Literal markers in the input are preserved if the model changes nothing else. No piece
        contains one, so they are encoded with byte fallback and survive decoding.
        """
        normalised = self._model.normalize(text).replace(_SPACE_MARK, " ")
        if _SPACE_MARK in text and normalised.endswith(text.replace(_SPACE_MARK, " ")):
            return normalised[: -len(text)] + text
        return normalised

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return self._separates.take(data[:-1].astype(np.uint16) << 8 | data[1:])

    def _lattice(self, chunks: pa.Array) -> tuple[Lattice, np.ndarray]:
        code_points = to_code_points(str(to_utf8_buffers(chunks)[0], "utf-8"))
        return (
            Lattice(self.trie, code_points, pc.utf8_length(chunks).to_numpy()),
            code_points,
        )

    def _best_of_chunks(self, chunks: pa.Array) -> pa.StructArray:
        """Return the ids and score of each chunk's best path, and its gap to the second best."""
        results = []
        for chunk_slice in [*iter_slices(chunks, _LATTICE_BYTES)] or [slice(0)]:
            lattice, code_points = self._lattice(chunks[chunk_slice])
            ids = build_list_array(
                *self._spell(*lattice.best_path(), code_points, lattice.offsets)
            )
            columns = ids, lattice.totals, lattice.gaps
            results.append(pa.StructArray.from_arrays(columns, ["ids", "score", "gap"]))
        return pa.concat_arrays(results)

    def _spell(
        self,
        piece_ids: np.ndarray,
        starts: np.ndarray,
        code_points: np.ndarray,
        nodes: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a path's ids after any byte fallback, and each node's offset into those ids."""
        ids = piece_ids.astype(np.int32)
        node_offsets = starts.searchsorted(nodes)
        is_unknown = ids == self._unknown
        if self._byte_ids[0] == self._unknown or not is_unknown.any():
            return ids, node_offsets
        unknown_chars = code_points[starts[is_unknown]]
        widths = np.ones(len(ids), np.int64)
        widths[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_chars, "right"
        )
        utf8_bytes = np.frombuffer(
            unknown_chars.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids = np.repeat(ids, widths)
        ids[ids == self._unknown] = self._byte_ids[utf8_bytes]
        return ids, lengths_to_offsets(widths)[node_offsets]


def _broadcast_codec(spark: SparkSession, model_path: str | None) -> Broadcast:
    model_proto = read_vocabulary(model_path, DEFAULT_MODEL)
    return broadcast_per_worker(spark, lambda: PieceCodec(model_proto))


def _log_probabilities(
    model: SentencePieceProcessor, normal_pieces: dict[str, int]
) -> np.ndarray:
    """Return each piece's log probability. All-integer scores are treated as BPE merge ranks."""
    ids = np.fromiter(normal_pieces.values(), np.int64)
    scores = np.array([model.get_score(piece_id) for piece_id in range(len(model))])
    if np.all(scores % 1 == 0):
        weights = 1 / np.arange(1, len(ids) + 1)
        scores[ids[np.argsort(-scores[ids], kind="stable")]] = np.log(
            weights / weights.sum()
        )
    scores[model.unk_id()] = scores[ids].min() - _UNKNOWN_PENALTY
    return scores


def _smallest_indices(values: np.ndarray, count: int) -> np.ndarray:
    """Return the sorted indices of the ``count`` smallest values, breaking ties by lowest index."""
    if not 0 < count < len(values):
        return np.arange(min(count, len(values)))
    indices = np.flatnonzero(values <= np.partition(values, count - 1)[count - 1])
    return np.sort(indices[np.argsort(values[indices], kind="stable")[:count]])
