"""The Zstandard seekable format: independent frames, followed by a seek table of their sizes in a skippable frame.

Any Zstandard decoder can read the file sequentially; one that supports the seek table can start at any frame.
"""

from __future__ import annotations

import struct
from itertools import accumulate
from os import SEEK_END
from typing import BinaryIO

import zstandard

# Magic numbers and struct formats for the skippable frame header, seek table entries and seek table footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER, _ENTRY, _FOOTER = "<II", "<II", "<IBI"
_ENTRY_BYTES = struct.calcsize(_ENTRY)
_FOOTER_BYTES = struct.calcsize(_FOOTER)


class SeekableWriter:
    """Groups whole records into frames of about ``frame_bytes`` before compression."""

    def __init__(self, frame_bytes: int, level: int) -> None:
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._frame_bytes = frame_bytes
        self._open_frame = bytearray()
        self._frames = bytearray()
        self._entries = []

    def __len__(self) -> int:
        """Return the compressed size of all closed frames, in bytes."""
        return len(self._frames)

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset in the uncompressed frame."""
        location = len(self._entries), len(self._open_frame)
        self._open_frame += record
        if len(self._open_frame) >= self._frame_bytes:
            self._close_frame()
        return location

    def finish(self) -> bytearray:
        """Close any open frame, append the seek table and return the complete file contents."""
        if self._open_frame:
            self._close_frame()
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._frames += (
            struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )
        return self._frames

    def _close_frame(self) -> None:
        frame = self._compressor.compress(self._open_frame)
        self._entries.append(struct.pack(_ENTRY, len(frame), len(self._open_frame)))
        self._frames += frame
        self._open_frame = bytearray()


class SeekableReader:
    """Reads individual frames of a file written by ``SeekableWriter``. Raises on a corrupt seek table or frame."""

    def __init__(self, file: BinaryIO) -> None:
        file.seek(-_FOOTER_BYTES, SEEK_END)
        n_frames, flags, magic = struct.unpack(_FOOTER, file.read(_FOOTER_BYTES))
        if magic != _SEEKABLE_MAGIC or flags:
            raise ValueError("the file does not end in a plain Zstandard seek table")
        file.seek(-_FOOTER_BYTES - n_frames * _ENTRY_BYTES, SEEK_END)
        entries = struct.iter_unpack(_ENTRY, file.read(n_frames * _ENTRY_BYTES))
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._starts = [
            0,
            *accumulate(compressed_size for compressed_size, _ in entries),
        ]

    def __len__(self) -> int:
        """Return the number of frames."""
        return len(self._starts) - 1

    def frame(self, index: int) -> bytes:
        """Read and decompress the frame at ``index``."""
        self._file.seek(self._starts[index])
        return self._decompressor.decompress(
            self._file.read(self._starts[index + 1] - self._starts[index])
        )
