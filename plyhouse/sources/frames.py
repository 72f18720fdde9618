"""Read a byte range of a zstd dump within a task.

A zstd file is a sequence of frames that decompress independently, so many tasks can read one dump in
parallel. A *span* is the contiguous range of complete frames read by one task. Frames can end mid-record,
so a span owns each record whose separator starts within it and reads past its end to complete the last one.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import suppress
from itertools import islice

import pyarrow as pa
import zstandard

# The first four bytes of every data frame (RFC 8878).
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"

# The trailing space prevents an EventDate tag from being treated as the start of a new game.
GAME_START = "[Event "
SEPARATOR = b"\n" + GAME_START.encode()

_READ_BYTES = 4 << 20
_FEED_BYTES = 16 << 10
_TEXT_BLOCK_BYTES = 4 << 20
_LARGEST_WINDOW_BYTES = 1 << 31

# Enough input chunks to cover the largest possible first block of a frame.
_MAX_PROBE_READS = 9


def _decompress(file: pa.NativeFile, offset: int) -> Iterator[tuple[bytes, int | None]]:
    """Yield ``(text, frame_end)`` chunks from ``offset`` onwards. ``frame_end`` is None unless the chunk ends a frame."""
    decompressor = zstandard.ZstdDecompressor(max_window_size=_LARGEST_WINDOW_BYTES)
    frame_decoder = None
    while offset < file.size():
        data = memoryview(file.read_at(min(_READ_BYTES, file.size() - offset), offset))
        while data:
            frame_decoder = frame_decoder or decompressor.decompressobj()
            chunk = data[:_FEED_BYTES]
            text = frame_decoder.decompress(chunk)
            consumed_bytes = len(chunk) - len(frame_decoder.unused_data)
            data = data[consumed_bytes:]
            offset = offset + consumed_bytes
            frame_decoder = None if frame_decoder.eof else frame_decoder
            yield text, offset if frame_decoder is None else None
    if frame_decoder is not None:
        raise zstandard.ZstdError("the file ends in the middle of a frame")


def find_first_frame(file: pa.NativeFile, start: int, end: int) -> int | None:
    """Return the first candidate frame offset in a byte range, or None if there is none.

    A match can be a false positive inside another frame. It is only confirmed when the previous span ends there.
    """
    for chunk_start in range(start, end, _READ_BYTES):
        data, match_index = (
            file.read_at(
                min(_READ_BYTES, end - chunk_start) + len(FRAME_MAGIC) - 1, chunk_start
            ),
            -1,
        )
        while (match_index := data.find(FRAME_MAGIC, match_index + 1)) >= 0:
            with suppress(zstandard.ZstdError):
                if any(
                    text
                    for text, _ in islice(
                        _decompress(file, chunk_start + match_index), _MAX_PROBE_READS
                    )
                ):
                    return chunk_start + match_index
    return None


class SpanReader:
    """Read the text owned by the span from ``start`` to ``end``, in blocks of complete records.

    Every block except a file's first starts with the separator. After iteration, ``reached`` is the end offset of
    the span's last frame, which exceeds ``end`` if ``end`` is not a frame boundary.
    """

    def __init__(self, file: pa.NativeFile, start: int, end: int):
        self._file = file
        self._start = start
        self._end = end
        self.reached: int | None = None

    def __iter__(self) -> Iterator[bytearray]:
        blocks = self._blocks()
        if self._start:
            _, separator, remainder = next(blocks).partition(SEPARATOR)
            yield separator + remainder
        yield from blocks

    def _blocks(self) -> Iterator[bytearray]:
        buffer, span_boundary = bytearray(), None
        for text, frame_end in _decompress(self._file, self._start):
            search_start = max(len(buffer) - len(SEPARATOR), 0)
            buffer += text
            if span_boundary is not None:
                if (
                    record_end := buffer.find(
                        SEPARATOR, max(span_boundary, search_start)
                    )
                ) >= 0:
                    del buffer[record_end:]
                    break
            elif frame_end and frame_end >= self._end:
                self.reached, span_boundary = frame_end, len(buffer)
            elif (
                len(buffer) >= _TEXT_BLOCK_BYTES
                and (block_end := buffer.rfind(SEPARATOR, search_start)) > 0
            ):
                yield buffer[:block_end]
                del buffer[:block_end]
        yield buffer
