"""Tokenize batches of texts into lower-case words, and hash words and n-grams.

A word is a run of letters, combining marks and, optionally, digits. Chinese and Japanese are
written without spaces, so each of their characters is treated as a separate word.
"""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cardsieve.llm.arrays import (
    to_code_points,
    lengths_to_offsets,
    lengths_to_parent_indices,
    from_utf8_buffers,
    to_utf8_buffers,
)

_UNSPACED_SCRIPTS = ("CJK", "HIRAGANA", "KATAKANA")
# 2^64 divided by the golden ratio, the standard constant for multiplicative hashing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded words: text i contains ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return lengths_to_parent_indices(self.counts())

    def hashes(self) -> np.ndarray:
        """Hash each word, case-folding sharp s and final sigma to match their upper-case forms."""
        folded = pc.replace_substring(
            pc.replace_substring(self.vocabulary, "ß", "ss"), "ς", "σ"
        )
        return word_hashes(folded)[self.codes]


def split_words(texts: pa.Array, digits: bool = True) -> Words:
    data, offsets = to_utf8_buffers(pc.utf8_lower(texts))
    word_mask, starts, ends = _find_word_boundaries(data, offsets, digits)
    encoded = from_utf8_buffers(
        data[word_mask], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(starts, offsets)
    )


def word_positions(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end character offsets of each word in ``text``."""
    data, offsets = to_utf8_buffers(pc.utf8_lower(pa.array([text])))
    _, starts, ends = _find_word_boundaries(data, offsets, digits=True)
    char_offsets = lengths_to_offsets(data & 0xC0 != 0x80)
    return char_offsets[starts], char_offsets[ends]


def word_hashes(words: pa.Array) -> np.ndarray:
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words)
    ).view(np.int64)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of 64-bit values."""
    mixed = first.view(np.uint64) * _MULTIPLIER
    return (mixed ^ (mixed >> np.uint64(29))).view(np.int64) + second


def gram_hashes(symbols: np.ndarray, size: int) -> np.ndarray:
    """Return the hash of every n-gram of length ``size``, indexed by start position."""
    count = max(len(symbols) - size + 1, 0)
    hashes = np.full(count, size, np.int64)
    for shift in range(size):
        hashes = combine_hashes(hashes, symbols[shift : shift + count])
    return hashes


def _find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray, digits: bool
) -> tuple[np.ndarray, ...]:
    """Return a mask of the word bytes in lower-case texts, and word start and end offsets."""
    word_mask = (data >= ord("a")) & (data <= ord("z"))
    if digits:
        word_mask |= (data >= ord("0")) & (data <= ord("9"))
    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = True

    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = to_code_points(data[non_ascii].tobytes().decode())
    widths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    is_word_char, is_unspaced = _classify_code_points(
        code_points, "LMN" if digits else "LM"
    )
    word_mask[non_ascii] = np.repeat(is_word_char, widths)
    lead_bytes = non_ascii[lengths_to_offsets(widths)[:-1][is_unspaced]]
    breaks[lead_bytes] = breaks[lead_bytes + widths[is_unspaced]] = True

    word_after = np.append(word_mask, False)
    word_before = np.append(False, word_mask)
    starts = word_after & (breaks | ~word_before)
    ends = word_before & (breaks | ~word_after)
    return word_mask, np.flatnonzero(starts), np.flatnonzero(ends)


def _classify_code_points(
    code_points: np.ndarray, categories: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the code points in the given Unicode categories and in unspaced scripts."""
    counts = np.bincount(code_points)
    is_word_char, is_unspaced = np.zeros((2, len(counts)), bool)
    for code_point in np.flatnonzero(counts).tolist():
        is_word_char[code_point] = (
            unicodedata.category(chr(code_point))[0] in categories
        )
        is_unspaced[code_point] = unicodedata.name(chr(code_point), "").startswith(
            _UNSPACED_SCRIPTS
        )
    return is_word_char[code_points], is_unspaced[code_points]
