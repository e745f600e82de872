"""Token-id shards as wavelet matrices.

A shard holds the token ids of consecutive documents as bit-planes, from the
highest bit to the lowest.  Each plane lists one bit of every id; between
planes the ids are stably reordered, those with a 0 bit first.  The count of
1 bits before each block of a plane is kept beside it, so that one compressed
file answers which id is at a position, how often an id occurs before a
position, and where its n-th occurrence is, reading only a few blocks.

File format, little-endian: the magic bytes, then unsigned 64-bit numbers of
ids, documents and planes; per document a 64-bit key (the smallest number
stands for a null key) and its number of ids; per plane the number of 0 bits,
then for each block the 1 bits before it and the end of its bytes; then the
blocks of all planes, each compressed by zstd where that makes it smaller.
"""

from __future__ import annotations

import struct

import numpy as np

MAGIC = b"WMTOKEN1"
BLOCK_BYTES = 4096
BLOCK_BITS = BLOCK_BYTES * 8
NULL_KEY = np.iinfo(np.int64).min


def _zeros_first(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the 0 bits and of the 1 bits; taking these is faster than selecting by the bits."""
    return np.flatnonzero(~bits), np.flatnonzero(bits)


def build_shard(ids: np.ndarray, keys: np.ndarray, sizes: np.ndarray) -> bytes:
    """The file of a shard: ``ids`` of documents with ``keys``, ``sizes`` ids each."""
    import zstandard

    pack = zstandard.ZstdCompressor(level=1).compress
    planes = max(1, int(ids.max()).bit_length()) if len(ids) else 1
    values = ids.astype(np.uint16 if planes <= 16 else np.uint32)
    directory, blocks, end = [], [], 0
    for plane in reversed(range(planes)):
        bits = (values >> plane) & 1 == 1
        packed = np.packbits(bits)
        data = packed.tobytes()
        ones = np.empty(0, np.int64)
        if len(bits):
            ones = np.add.reduceat(np.bitwise_count(packed), np.arange(0, len(packed), BLOCK_BYTES), dtype=np.int64)
        ends = np.empty(len(ones), np.int64)
        for i in range(len(ones)):
            raw = data[i * BLOCK_BYTES:(i + 1) * BLOCK_BYTES]
            small = pack(raw)
            blocks.append(small if len(small) < len(raw) else raw)
            end += len(blocks[-1])
            ends[i] = end
        directory += [struct.pack("<Q", len(bits) - int(ones.sum())),
                      np.column_stack([np.cumsum(ones) - ones, ends]).astype("<u8").tobytes()]
        values = values.take(np.concatenate(_zeros_first(bits)))
    head = struct.pack("<QQQ", len(ids), len(keys), planes)
    documents = np.column_stack([keys, sizes]).astype("<i8").tobytes()
    return b"".join([MAGIC, head, documents, *directory, *blocks])


class Shard:
    """Reads a shard file."""

    def __init__(self, content: bytes):
        if content[:8] != MAGIC:
            raise ValueError("not a token shard")
        self.size, documents, self.planes = struct.unpack_from("<QQQ", content, 8)
        at = 32
        table = np.frombuffer(content, "<i8", 2 * documents, at).reshape(-1, 2)
        self.keys, self.sizes = table[:, 0], table[:, 1]
        at += table.nbytes
        self._blocks = -(-self.size // BLOCK_BITS)
        self._zeros, self._ones, self._ends = [], [], []
        for _ in range(self.planes):
            self._zeros.append(struct.unpack_from("<Q", content, at)[0])
            entry = np.frombuffer(content, "<u8", 2 * self._blocks, at + 8).reshape(-1, 2).astype(np.int64)
            self._ones.append(entry[:, 0])
            self._ends.append(entry[:, 1])
            at += 8 + 16 * self._blocks
        self._data = memoryview(content)[at:]

    def _block(self, plane: int, i: int) -> np.ndarray:
        """The bits of a block of the plane that is ``plane`` planes below the highest."""
        import zstandard

        ends = self._ends[plane]
        start = ends[i - 1] if i else (self._ends[plane - 1][-1] if plane else 0)
        raw = self._data[start:ends[i]]
        bits = min(BLOCK_BITS, self.size - i * BLOCK_BITS)
        if len(raw) < -(-bits // 8):
            raw = zstandard.ZstdDecompressor().decompress(raw, max_output_size=BLOCK_BYTES)
        return np.unpackbits(np.frombuffer(raw, np.uint8), count=bits).view(bool)

    def _rank(self, plane: int, position: int) -> int:
        """1 bits of a plane before ``position``."""
        i, rest = divmod(position, BLOCK_BITS)
        if i == self._blocks:
            return self.size - self._zeros[plane]
        return int(self._ones[plane][i]) + (int(self._block(plane, i)[:rest].sum()) if rest else 0)

    def _select(self, plane: int, bit: int, n: int) -> int:
        """Position of the ``n``-th (from 0) ``bit`` of a plane."""
        before = self._ones[plane] if bit else np.arange(self._blocks) * BLOCK_BITS - self._ones[plane]
        i = int(np.searchsorted(before, n, side="right")) - 1
        return i * BLOCK_BITS + int(np.flatnonzero(self._block(plane, i) == bool(bit))[n - before[i]])

    def access(self, position: int) -> int:
        """The id at ``position``."""
        if not 0 <= position < self.size:
            raise IndexError(position)
        value = 0
        for plane in range(self.planes):
            i, rest = divmod(position, BLOCK_BITS)
            bit = int(self._block(plane, i)[rest])
            ones = self._rank(plane, position)
            position = self._zeros[plane] + ones if bit else position - ones
            value = value << 1 | bit
        return value

    def _descend(self, token: int, position: int) -> tuple[int, int]:
        """Where the run of ``token`` starts after the last plane, and the end of those before ``position``."""
        low, high = 0, position
        for plane in range(self.planes):
            a, b = self._rank(plane, low), self._rank(plane, high)
            if token >> (self.planes - 1 - plane) & 1:
                low, high = self._zeros[plane] + a, self._zeros[plane] + b
            else:
                low, high = low - a, high - b
        return low, high

    def count(self, token: int, position: int | None = None) -> int:
        """Occurrences of ``token`` before ``position`` (in the whole shard by default)."""
        if token < 0 or token >> self.planes:
            return 0
        low, high = self._descend(token, self.size if position is None else position)
        return high - low

    def find(self, token: int, n: int) -> int:
        """Position of the ``n``-th (from 0) occurrence of ``token``."""
        if not 0 <= n < self.count(token):
            raise IndexError(n)
        position = self._descend(token, 0)[0] + n
        for plane in reversed(range(self.planes)):
            bit = token >> (self.planes - 1 - plane) & 1
            position = self._select(plane, bit, position - self._zeros[plane] if bit else position)
        return position

    def ids(self) -> np.ndarray:
        """All ids in order."""
        values = np.zeros(self.size, np.uint32)
        for plane in reversed(range(self.planes)):
            if not self.size:
                break
            bits = np.concatenate([self._block(plane, i) for i in range(self._blocks)])
            above = np.empty_like(values)
            zeros, ones = _zeros_first(bits)
            above[zeros] = values[:len(zeros)]
            above[ones] = values[len(zeros):]
            values = above | bits.astype(np.uint32) << (self.planes - 1 - plane)
        return values
