"""Binary file format for token ids: fixed-size blocks, split into byte planes and compressed.

The high bytes of token ids have far fewer distinct values than the low bytes. Interleaving hides
this from the compressor; separate planes are entropy-coded separately. Integers are little-endian:

    chunk ...   one zstandard frame per plane, lowest byte first, for each block of ids
    index       uint32 frame size per chunk and plane
    footer      uint64 id count, uint32 ids per block, uint8 plane count, magic bytes "IDPLANE1"
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import zstandard

_FOOTER = struct.Struct("<QIB8s")
_MAGIC = b"IDPLANE1"
ID = np.dtype("<u4")


class PlaneWriter:
    """Appends token ids to a stream, buffering at most one block."""

    def __init__(
        self, stream: pa.NativeFile, n_planes: int, block_ids: int, level: int = 1
    ) -> None:
        self.count = 0
        self._stream = stream
        self._planes = n_planes
        self._block_ids = block_ids
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._waiting = np.empty(0, ID)
        self._frame_sizes: list[int] = []

    def append(self, ids: np.ndarray) -> None:
        """Append token ids to the file."""
        if len(ids) and (ids.min() < 0 or int(ids.max()) >> 8 * self._planes):
            raise ValueError(f"An id does not fit into {self._planes} bytes")
        self.count += len(ids)
        ids = np.concatenate([self._waiting, ids], dtype=ID, casting="unsafe")
        aligned_length = len(ids) - len(ids) % self._block_ids
        for block in ids[:aligned_length].reshape(-1, self._block_ids):
            self._write_chunk(block)
        self._waiting = ids[aligned_length:]

    def finish(self) -> None:
        """Flush any partial block, then write the chunk index and the footer."""
        if len(self._waiting):
            self._write_chunk(self._waiting)
        self._stream.write(np.array(self._frame_sizes, ID).tobytes())
        self._stream.write(
            _FOOTER.pack(self.count, self._block_ids, self._planes, _MAGIC)
        )

    def _write_chunk(self, block: np.ndarray) -> None:
        for plane in block.view(np.uint8).reshape(-1, ID.itemsize).T[: self._planes]:
            frame = self._compressor.compress(np.ascontiguousarray(plane))
            self._stream.write(frame)
            self._frame_sizes.append(len(frame))


class PlaneReader:
    """Reads any range of token ids, using the chunk index to load only the required chunks."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_offset = file.size() - _FOOTER.size
        footer = (
            file.read_at(_FOOTER.size, footer_offset) if footer_offset >= 0 else b""
        )
        if not footer.endswith(_MAGIC):
            raise ValueError("This is not a complete file of token ids")
        self.count, self._block_ids, self._planes, _ = _FOOTER.unpack(footer)
        index_size = -(-self.count // self._block_ids) * self._planes * ID.itemsize
        frame_sizes = np.frombuffer(
            file.read_at(index_size, footer_offset - index_size), ID
        )
        self._frame_starts = [0, *np.cumsum(frame_sizes, dtype=np.int64).tolist()]
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._number, self._block = -1, np.empty(0, ID)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``."""
        if not 0 <= start <= stop <= self.count:
            raise IndexError(f"The file has {self.count} ids, not {start} to {stop}")
        parts = [np.empty(0, ID)]
        for chunk_index in range(start // self._block_ids, -(-stop // self._block_ids)):
            chunk_start = chunk_index * self._block_ids
            parts.append(
                self._chunk(chunk_index)[
                    max(start - chunk_start, 0) : stop - chunk_start
                ]
            )
        return np.concatenate(parts)

    def _chunk(self, chunk_index: int) -> np.ndarray:
        if chunk_index != self._number:
            block = np.zeros(
                min(self._block_ids, self.count - chunk_index * self._block_ids), ID
            )
            for plane in range(self._planes):
                frame_index = chunk_index * self._planes + plane
                start, stop = self._frame_starts[frame_index : frame_index + 2]
                content = self._decompressor.decompress(
                    self._file.read_at(stop - start, start)
                )
                block.view(np.uint8)[plane :: ID.itemsize] = np.frombuffer(
                    content, np.uint8
                )
            self._number, self._block = chunk_index, block
        return self._block
