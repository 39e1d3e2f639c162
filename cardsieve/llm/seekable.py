"""Reader and writer for the Zstandard seekable format, which allows random access to frames.

File layout, with all integers little-endian:

1. independent Zstandard frames;
2. a skippable frame with the caller's metadata (the *catalogue*), compressed and checksummed;
3. a skippable frame with the seek table: each preceding frame's compressed size, uncompressed
   size and the low 32 bits of its content's XXH64; then the frame count, a flag and a magic number.

Any Zstandard decoder skips the last two and returns the concatenated frame contents.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from cardsieve.llm.arrays import lengths_to_offsets

# Magic numbers and the checksum flag of the format.
_CATALOGUE_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80

_SKIPPABLE_HEADER = "<II"
_ENTRY = "<III"
_FOOTER = "<IBI"


class CorruptFileError(OSError):
    """Raised when a file is truncated or fails checksum validation."""


class FrameWriter:
    """Appends frames to a new file, which is complete once ``finish`` has been called."""

    def __init__(self, file: BinaryIO, level: int = 3):
        self._file = file
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._table = bytearray()

    def add(self, content: bytes) -> None:
        self._write(self._compressor.compress(content), content)

    def finish(self, catalogue: bytes) -> None:
        self._write(
            _build_skippable_frame(
                _CATALOGUE_MAGIC, self._compressor.compress(catalogue)
            ),
            b"",
        )
        num_frames = len(self._table) // struct.calcsize(_ENTRY)
        footer = struct.pack(_FOOTER, num_frames, _HAS_CHECKSUMS, _SEEKABLE_MAGIC)
        self._file.write(
            _build_skippable_frame(_SEEK_TABLE_MAGIC, bytes(self._table) + footer)
        )

    def _write(self, frame: bytes, content: bytes) -> None:
        self._file.write(frame)
        self._table += struct.pack(_ENTRY, len(frame), len(content), _checksum(content))


class FrameReader:
    """Loads a file's seek table, then reads individual frames on demand."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        end = file.seek(0, 2) - struct.calcsize(_FOOTER)
        num_frames, *signature = struct.unpack(
            _FOOTER, self._read(end, end + struct.calcsize(_FOOTER))
        )
        if signature != [_HAS_CHECKSUMS, _SEEKABLE_MAGIC]:
            raise CorruptFileError("the file does not end in a seek table")
        start = end - num_frames * struct.calcsize(_ENTRY)
        entries = np.frombuffer(self._read(start, end), "<u4").reshape(-1, 3)
        self._offsets = lengths_to_offsets(entries[:, 0])
        self._checksums = entries[:, 2]
        if self._offsets[-1] + struct.calcsize(_SKIPPABLE_HEADER) != start:
            raise CorruptFileError(
                "the seek table does not add up to the size of the file"
            )

    def catalogue(self) -> bytes:
        start, end = self._offsets[-2:]
        return self._decompress(start + struct.calcsize(_SKIPPABLE_HEADER), end)

    def frame(self, index: int) -> bytes:
        content = self._decompress(*self._offsets[index : index + 2])
        if _checksum(content) != self._checksums[index]:
            raise CorruptFileError(f"frame {index} does not match its checksum")
        return content

    def _decompress(self, start: int, end: int) -> bytes:
        try:
            return self._decompressor.decompress(self._read(int(start), int(end)))
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"the frame at byte {start} is damaged: {error}"
            ) from error

    def _read(self, start: int, end: int) -> bytes:
        if start < 0:
            raise CorruptFileError("the file is too short for its seek table")
        self._file.seek(start)
        return self._file.read(end - start)


def _build_skippable_frame(magic: int, payload: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER, magic, len(payload)) + payload


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
