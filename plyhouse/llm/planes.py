"""A compressed file format for token ids that gives data loaders random access without Spark.

The ids are split into fixed-size chunks. Each chunk is transposed so that plane ``k`` holds the ``k``-th byte or bit
of every id, and each plane is one zstd frame. High-order planes are nearly constant and compress to almost nothing,
so 32-bit ids take no more space than the vocabulary size requires.

    plane ... plane | chunk index: start offset of each plane, final end offset | id count, chunk size, plane bits, magic

All integers are little-endian. Index offsets and the id count are 64-bit; chunk size and plane bits are 32-bit.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from plyhouse.errors import PlyhouseError

ID_TYPE = np.dtype("<u4")

_FOOTER, _MAGIC = "<QII8s", b"PLANES01"
_FOOTER_BYTES = struct.calcsize(_FOOTER)
_OFFSET_TYPE = np.dtype("<i8")


@dataclass(frozen=True)
class PlaneLayout:
    """File layout: ``chunk_ids`` ids per chunk, ``plane_bits`` (8 or 1) of each id per plane, and the zstd ``level``."""

    chunk_ids: int = 1 << 17
    plane_bits: int = 8
    level: int = 3

    def __post_init__(self):
        if self.plane_bits not in (1, 8) or self.chunk_ids < 1:
            raise ValueError(
                "A plane has 1 or 8 bits of each id, and a chunk at least one id."
            )

    @property
    def planes(self) -> int:
        return 8 * ID_TYPE.itemsize // self.plane_bits


def split_planes(values: np.ndarray, plane_bits: int = 8) -> np.ndarray:
    """Split integers into byte or bit planes, one row of bytes per plane, least significant first."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return (
        planes
        if plane_bits == 8
        else np.packbits(np.unpackbits(planes, axis=0, bitorder="little"), axis=1)
    )


def join_planes(
    planes: np.ndarray, count: int, dtype: np.dtype, plane_bits: int = 8
) -> np.ndarray:
    """Reassemble ``count`` integers from their planes. Inverse of ``split_planes``."""
    if plane_bits == 1:
        planes = np.packbits(
            np.unpackbits(planes, axis=1, count=count), axis=0, bitorder="little"
        )
    values = np.empty((count, len(planes)), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view(dtype).ravel()


class PlaneWriter:
    """Writes ids to a stream, buffering any partial chunk. The file is incomplete until ``finish`` is called."""

    def __init__(self, stream: pa.NativeFile, layout: PlaneLayout = PlaneLayout()):
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(layout.level, write_checksum=True)
        self._waiting = np.zeros(0, ID_TYPE)
        self._index = [0]
        self.count = 0

    def append(self, ids: np.ndarray) -> None:
        self.count += len(ids)
        ids = np.concatenate([self._waiting, ids], dtype=ID_TYPE)
        chunk_size = self._layout.chunk_ids
        *chunks, self._waiting = np.split(
            ids, range(chunk_size, len(ids) + 1, chunk_size)
        )
        for chunk in chunks:
            self._write_chunk(chunk)

    def finish(self) -> None:
        if len(self._waiting):
            self._write_chunk(self._waiting)
        self._stream.write(np.array(self._index, _OFFSET_TYPE).tobytes())
        self._stream.write(
            struct.pack(
                _FOOTER,
                self.count,
                self._layout.chunk_ids,
                self._layout.plane_bits,
                _MAGIC,
            )
        )

    def _write_chunk(self, ids: np.ndarray) -> None:
        for plane in split_planes(ids, self._layout.plane_bits):
            self._index.append(
                self._index[-1] + self._stream.write(self._compressor.compress(plane))
            )


class PlaneReader:
    """Reads any range of a file's ``count`` ids, decompressing only the chunks that overlap it."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = file.size() - _FOOTER_BYTES
        footer = (
            file.read_at(_FOOTER_BYTES, footer_offset) if footer_offset > 0 else b""
        )
        if not footer.endswith(_MAGIC):
            raise PlyhouseError("This is not a whole file of token ids.")
        self.count, chunk_size, plane_bits, _ = struct.unpack(_FOOTER, footer)
        self._file = file
        self._layout = PlaneLayout(chunk_size, plane_bits)
        index_bytes = (
            -(-self.count // chunk_size) * self._layout.planes + 1
        ) * _OFFSET_TYPE.itemsize
        self._index = np.frombuffer(
            file.read_at(index_bytes, footer_offset - index_bytes), _OFFSET_TYPE
        )
        self._decompressor = zstandard.ZstdDecompressor()
        self._last_chunk = (None, None)

    def read(self, start: int, length: int) -> np.ndarray:
        if not 0 <= start <= start + length <= self.count:
            raise IndexError(f"The file has {self.count} ids.")
        chunk_size = self._layout.chunk_ids
        end = start + length
        chunk_starts = range(start - start % chunk_size, end, chunk_size)
        parts = (
            self._chunk(offset // chunk_size)[max(start - offset, 0) : end - offset]
            for offset in chunk_starts
        )
        return np.concatenate([np.zeros(0, ID_TYPE), *parts])

    def _chunk(self, chunk_index: int) -> np.ndarray:
        if self._last_chunk[0] != chunk_index:
            layout = self._layout
            offsets = self._index[chunk_index * layout.planes :][: layout.planes + 1]
            compressed = memoryview(
                self._file.read_at(offsets[-1] - offsets[0], offsets[0])
            )
            planes = b"".join(
                self._decompressor.decompress(compressed[a:b])
                for a, b in pairwise(offsets - offsets[0])
            )
            count = min(layout.chunk_ids, self.count - chunk_index * layout.chunk_ids)
            planes = np.frombuffer(planes, np.uint8).reshape(layout.planes, -1)
            self._last_chunk = chunk_index, join_planes(
                planes, count, ID_TYPE, layout.plane_bits
            )
        return self._last_chunk[1]
