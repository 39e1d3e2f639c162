"""Encode text with the ``tokenizers`` library, caching token ids per distinct word.

A byte-level BPE tokenizer pre-tokenizes with a regex and never merges across those boundaries.
Splitting text at guaranteed boundaries therefore preserves the token ids and lets each distinct
chunk be encoded once instead of at every occurrence. Other tokenizers receive unsplit text.
"""

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cardsieve.llm.arrays import (
    ChunkCache,
    chunk_texts,
    build_list_array,
    lengths_to_offsets,
    iter_slices,
)

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
_BYTES_PER_CALL = 1 << 16


class TokenEncoder:
    """Batch equivalent of ``encode(text, add_special_tokens=False)``; never truncates or pads."""

    def __init__(self, tokenizer_json: bytes):
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._tokenizer.get_vocab().values())
        config = json.loads(tokenizer_json)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        self._splits_by_pattern = (
            config.get("normalizer") is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space", True)
        )
        self._added_tokens = [
            token["content"] for token in config.get("added_tokens", [])
        ]
        self._memo = ChunkCache(self._encode_chunks)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and each text's offset into it."""
        chunks, chunk_offsets = chunk_texts(
            texts, lambda data, offsets: self._cuts(texts, data, offsets)
        )
        ids = self._memo(chunks)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[chunk_offsets]

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Mark chunk boundaries after word-final ASCII letters and before whitespace runs."""
        if not self._splits_by_pattern:
            return np.zeros_like(data[1:], bool)
        lowercased = data | 0x20
        is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
        is_boundary = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        spaces = np.flatnonzero(
            ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & ~is_boundary
        )
        prev, prev2 = data[spaces], data[spaces - 1]
        may_follow_space = (prev <= 0x20) | (prev >= 0x80) & np.isin(
            prev2, _WIDE_SPACE_BYTES
        )
        is_boundary[spaces[~may_follow_space]] = True
        # Added tokens are matched before pre-tokenization, so don't split texts that contain one.
        for token in self._added_tokens:
            for row in pc.indices_nonzero(pc.match_substring(texts, token)).to_pylist():
                is_boundary[offsets[row] : offsets[row + 1]] = False
        return is_boundary

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        ids = []
        for chunk_slice in iter_slices(chunks, _BYTES_PER_CALL):
            texts = chunks[chunk_slice].to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            ids += [encoding.ids for encoding in encodings]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return build_list_array(
            np.fromiter(chain.from_iterable(ids), np.int32), lengths_to_offsets(lengths)
        )
