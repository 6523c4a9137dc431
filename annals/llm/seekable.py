"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The seek table lists the frame sizes. It is stored in a skippable frame, so any Zstandard tool can
still decompress the whole file.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers, and struct formats for the seek table's header, entries and footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER = "<II"
_ENTRY = "<II"
_CHECKED_ENTRY = "<III"
_FOOTER = "<IBI"
_HAS_CHECKSUMS = 0x80


class FrameWriter:
    """Appends frames to a stream. Call ``finish`` to write the seek table."""

    def __init__(self, stream: BinaryIO, level: int = 3):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._entries: list[bytes] = []

    def append(self, content: bytes) -> int:
        """Write ``content`` as one compressed frame and return the frame index."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries.append(struct.pack(_ENTRY, len(frame), len(content)))
        return len(self._entries) - 1

    def finish(self) -> None:
        """Write the seek table."""
        footer = struct.pack(_FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC)
        table = b"".join(self._entries) + footer
        self._stream.write(struct.pack(_HEADER, _SKIPPABLE_MAGIC, len(table)) + table)


class FrameReader:
    """Provides random access to individual frames of a seekable stream."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = stream.seek(0, 2) - struct.calcsize(_FOOTER)
        stream.seek(max(footer_offset, 0))
        footer = stream.read()
        if footer_offset < 0 or struct.unpack(_FOOTER, footer)[2] != _SEEKABLE_MAGIC:
            raise ValueError("the file doesn't end in a seek table")
        num_frames, descriptor, _ = struct.unpack(_FOOTER, footer)
        entry_format = _CHECKED_ENTRY if descriptor & _HAS_CHECKSUMS else _ENTRY
        table_bytes = num_frames * struct.calcsize(entry_format)
        stream.seek(footer_offset - table_bytes)
        entries = struct.iter_unpack(entry_format, stream.read(table_bytes))
        self._starts = list(accumulate((entry[0] for entry in entries), initial=0))

    def __len__(self) -> int:
        return len(self._starts) - 1

    def read(self, index: int) -> bytes:
        """Return the decompressed content of the frame at ``index``."""
        start, end = self._starts[index : index + 2]
        self._stream.seek(start)
        return self._decompressor.decompress(self._stream.read(end - start))
