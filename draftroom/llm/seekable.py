"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The seek table lists the frame sizes and is stored in a skippable frame, so any Zstandard decoder
can read the file as a single stream.
"""

import os
import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers for the skippable frame that holds the seek table, and for the seek table footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1

_FRAME_HEADER = "<II"
_ENTRY = "<II"
_ENTRY_WITH_CHECKSUM = "<III"
_FOOTER = "<IBI"
_HAS_CHECKSUMS = 0x80


class SeekableWriter:
    """Groups records into frames of about `frame_bytes`. Records never span frames."""

    def __init__(self, file: BinaryIO, frame_bytes: int, level: int):
        self._file, self._frame_bytes = file, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._pending = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and offset in the uncompressed frame."""
        if len(self._pending) + len(record) > self._frame_bytes:
            self._end_frame()
        position = len(self._entries), len(self._pending)
        self._pending += record
        return position

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._end_frame()
        footer = struct.pack(_FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC)
        seek_table = b"".join([*self._entries, footer])
        self._file.write(
            struct.pack(_FRAME_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        if self._pending:
            frame = self._compressor.compress(self._pending)
            self._file.write(frame)
            self._entries.append(struct.pack(_ENTRY, len(frame), len(self._pending)))
            self._pending.clear()


class SeekableReader:
    """Decompresses individual frames without reading the rest of the file."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        footer_size = struct.calcsize(_FOOTER)
        file.seek(-footer_size, os.SEEK_END)
        self.n_frames, flags, magic = struct.unpack(_FOOTER, file.read(footer_size))
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("the file does not end with a seek table")
        entry_format = _ENTRY_WITH_CHECKSUM if flags & _HAS_CHECKSUMS else _ENTRY
        table_size = self.n_frames * struct.calcsize(entry_format)
        file.seek(-footer_size - table_size, os.SEEK_END)
        entries = struct.iter_unpack(entry_format, file.read(table_size))
        self._starts = [0, *accumulate(entry[0] for entry in entries)]

    def frame(self, index: int) -> bytes:
        """Return the decompressed content of the frame at `index`."""
        start, end = self._starts[index : index + 2]
        self._file.seek(start)
        return self._decompressor.decompress(self._file.read(end - start))
