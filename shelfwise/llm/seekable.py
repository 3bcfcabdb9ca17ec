"""The Zstandard seekable format: independent frames, then a seek table of sizes and checksums.

The seek table is a skippable frame, so any Zstandard tool can still decompress the whole file.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from shelfwise.llm.arrays import lengths_to_offsets

# Magic numbers and struct layouts defined by the format specification.
SKIPPABLE_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
_FRAME_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class CorruptFileError(Exception):
    """Raised when a file is truncated or its contents don't match its seek table."""


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class SeekableWriter:
    """Appends frames to an open file. Call ``finish`` to finalize the file."""

    def __init__(self, file: BinaryIO, level: int = 3) -> None:
        self._file = file
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._table = bytearray()

    def add(self, content: bytes) -> None:
        self._append(self._compressor.compress(content), content)

    def finish(self, metadata: bytes) -> None:
        """Write ``metadata`` in a skippable frame, followed by the seek table."""
        payload = metadata + struct.pack("<I", _checksum(metadata))
        self._append(_FRAME_HEADER.pack(SKIPPABLE_MAGIC, len(payload)) + payload, b"")
        num_frames = len(self._table) // _ENTRY.size
        table = self._table + _FOOTER.pack(num_frames, HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self._file.write(_FRAME_HEADER.pack(SEEK_TABLE_MAGIC, len(table)) + table)

    def _append(self, frame: bytes, content: bytes) -> None:
        self._file.write(frame)
        self._table += _ENTRY.pack(len(frame), len(content), _checksum(content))


class SeekableReader:
    """Loads the seek table of an open file and reads individual frames on demand."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        file.seek(0, 2)
        footer_start = file.tell() - _FOOTER.size
        num_frames, flags, magic = _FOOTER.unpack(
            self._read(footer_start, _FOOTER.size)
        )
        if (flags, magic) != (HAS_CHECKSUMS, SEEKABLE_MAGIC):
            raise CorruptFileError(
                "the file doesn't end in a seek table with checksums"
            )
        table_start = footer_start - num_frames * _ENTRY.size
        entries = np.frombuffer(
            self._read(table_start, num_frames * _ENTRY.size), "<u4"
        ).reshape(-1, 3)
        self._offsets = lengths_to_offsets(entries[:, 0])
        self._checksums = entries[:, 2]
        if self._offsets[-1] != table_start - _FRAME_HEADER.size:
            raise CorruptFileError("the frames don't add up to the size of the file")
        self.content_sizes = entries[:-1, 1].astype(np.int64)

    def content(self, frame_index: int) -> bytes:
        """Decompress one frame and verify its checksum."""
        try:
            content = self._decompressor.decompress(self._frame(frame_index))
        except zstandard.ZstdError as error:
            raise CorruptFileError(
                f"frame {frame_index} can't be decompressed"
            ) from error
        if _checksum(content) != self._checksums[frame_index]:
            raise CorruptFileError(f"frame {frame_index} fails its checksum")
        return content

    def note(self) -> bytes:
        """Return the metadata written by ``SeekableWriter.finish``."""
        payload = self._frame(len(self.content_sizes))[_FRAME_HEADER.size :]
        if payload[-4:] != struct.pack("<I", _checksum(payload[:-4])):
            raise CorruptFileError("the closing note fails its checksum")
        return payload[:-4]

    def _frame(self, frame_index: int) -> bytes:
        start, end = self._offsets[frame_index : frame_index + 2].tolist()
        return self._read(start, end - start)

    def _read(self, start: int, size: int) -> bytes:
        if start < 0:
            raise CorruptFileError("the file is too short")
        self._file.seek(start)
        return self._file.read(size)
