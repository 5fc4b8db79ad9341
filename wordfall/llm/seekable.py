"""The seekable Zstandard format: independent frames followed by a seek table of their sizes.

The seek table is a skippable frame, so any Zstandard decoder reads the file as one stream.
"""

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers at the start of the seek table frame and the end of its footer.
TABLE_MAGIC, FOOTER_MAGIC = 0x184D2A5E, 0x8F92EAB1

_FOOTER, _FOOTER_BYTES = "<IBI", 9
_CHECKSUM_FLAG = 0x80


class SeekableWriter:
    """Groups records into frames of about `frame_bytes`. No record spans two frames."""

    def __init__(self, sink: pa.NativeFile, frame_bytes: int, level: int = 3):
        self._sink, self._frame_bytes = sink, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._frame, self._sizes = bytearray(), []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and offset in the uncompressed frame."""
        position = len(self._sizes), len(self._frame)
        self._frame += record
        if len(self._frame) >= self._frame_bytes:
            self._end_frame()
        return position

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        if self._frame:
            self._end_frame()
        seek_table = b"".join(struct.pack("<II", *sizes) for sizes in self._sizes)
        seek_table += struct.pack(_FOOTER, len(self._sizes), 0, FOOTER_MAGIC)
        self._sink.write(struct.pack("<II", TABLE_MAGIC, len(seek_table)) + seek_table)

    def _end_frame(self) -> None:
        compressed = self._compressor.compress(self._frame)
        self._sink.write(compressed)
        self._sizes.append((len(compressed), len(self._frame)))
        self._frame = bytearray()


class SeekableReader:
    """Provides random access, reading only the footer, the seek table and the requested frames."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = max(source.size() - _FOOTER_BYTES, 0)
        footer = source.read_at(_FOOTER_BYTES, footer_offset).rjust(_FOOTER_BYTES)
        n_frames, flags, magic = struct.unpack(_FOOTER, footer)
        entry = struct.Struct("<III" if flags & _CHECKSUM_FLAG else "<II")
        if magic != FOOTER_MAGIC or n_frames * entry.size > footer_offset:
            raise ValueError("The file does not end in a seek table")
        seek_table = source.read_at(
            n_frames * entry.size, footer_offset - n_frames * entry.size
        )
        self._starts = [
            0,
            *accumulate(sizes[0] for sizes in entry.iter_unpack(seek_table)),
        ]

    def __len__(self) -> int:
        return len(self._starts) - 1

    def frame(self, index: int) -> bytes:
        """Decompress one frame and verify its checksum."""
        start, end = self._starts[index : index + 2]
        return self._decompressor.decompress(self._source.read_at(end - start, start))
