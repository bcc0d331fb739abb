"""Reader and writer for the Zstandard seekable format: independent frames plus a seek table.

The seek table is a skippable frame, so any Zstandard decoder can read the file as a plain stream.
"""

from __future__ import annotations

import struct
from hashlib import sha256

import numpy as np
import pyarrow as pa
import zstandard

from cupel.errors import CupelError
from cupel.llm.words import prefix_sums

# Magic numbers and struct layouts from the format spec. The seek table header holds a magic number
# and the table size, each entry holds a frame's compressed and decompressed sizes, and the footer
# holds the frame count, flags and a magic number.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEAD = struct.Struct("<II")
_ENTRY = struct.Struct("<II")
_TAIL = struct.Struct("<IBI")


class DamagedArchiveError(CupelError):
    """Raised when an archive's content does not match its seek table, index or record headers."""


class SeekableWriter:
    """Writes records into frames of about ``frame_bytes``. A record never spans two frames."""

    def __init__(self, sink: pa.NativeFile, frame_bytes: int, level: int) -> None:
        self._sink, self._frame_bytes = sink, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._pending = bytearray()
        self._entries = []
        self._digest = sha256()

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset within that frame."""
        location = len(self._entries), len(self._pending)
        self._pending += record
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> str:
        """Flush pending records, write the seek table and return the SHA-256 of the frames."""
        if self._pending:
            self._end_frame()
        seek_table = b"".join(self._entries) + _TAIL.pack(
            len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._sink.write(_HEAD.pack(_SKIPPABLE_MAGIC, len(seek_table)) + seek_table)
        return self._digest.hexdigest()

    def _end_frame(self) -> None:
        frame = self._compressor.compress(self._pending)
        self._sink.write(frame)
        self._digest.update(frame)
        self._entries.append(_ENTRY.pack(len(frame), len(self._pending)))
        self._pending.clear()


class SeekableReader:
    """Provides random access to frames, reading only the seek table and the requested frames."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = source.size() - _TAIL.size
        if footer_offset < _HEAD.size:
            raise DamagedArchiveError("the file is too short for a seek table")
        num_frames, flags, magic = _TAIL.unpack(
            source.read_at(_TAIL.size, footer_offset)
        )
        size = num_frames * _ENTRY.size
        if magic != _SEEKABLE_MAGIC or flags or size > footer_offset:
            raise DamagedArchiveError("the file does not end with a plain seek table")
        self._bounds = prefix_sums(
            np.frombuffer(source.read_at(size, footer_offset - size), "<u4")[::2]
        )

    def frame(self, index: int) -> bytes:
        """Return the decompressed content of a frame, verifying its checksum."""
        start = self._bounds[index]
        end = self._bounds[index + 1]
        try:
            return self._decompressor.decompress(
                self._source.read_at(end - start, start)
            )
        except zstandard.ZstdError as error:
            raise DamagedArchiveError(f"frame {index} is damaged") from error
