"""Hashes of arbitrary slices of a byte array from one prefix sum, and slices of
Arrow batches small enough for the arrays that this needs."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PRIME = (1 << 31) - 1
_BASES = (0x2545F491, 0x5851F42D)
_VALUES = np.random.default_rng(7).integers(1, _PRIME, (2, 256), dtype=np.uint64)


def _modulo(x: np.ndarray) -> np.ndarray:
    """Remainders by the prime of numbers below 2^62, which are overwritten."""
    for _ in range(2):
        high = x >> np.uint64(31)
        x &= np.uint64(_PRIME)
        x += high
    x[x >= _PRIME] -= np.uint64(_PRIME)
    return x


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    """The first `size` powers of a base, by doubling."""
    powers = np.ones(size, np.uint32)
    done = 1
    while done < size:
        more = min(done, size - done)
        powers[done:done + more] = _modulo(powers[:more] * np.uint64(pow(base, done, _PRIME)))
        done += more
    return powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit hash over all others."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class SliceHash:
    """Hashes of 62 bits: equal slices have equal hashes wherever they lie.

    Two polynomials modulo a prime make one hash.  Modulo a power of two, some regular
    texts would be equal for every base.
    """

    def __init__(self, data: np.ndarray):
        self._size = 1 << max(16, int(len(data)).bit_length())
        self._sums = []
        for base, values in zip(_BASES, _VALUES):
            sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum(_modulo(values[data] * _powers(base, self._size)[:len(data)]), out=sums[1:])
            self._sums.append(sums)

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        both = []
        for base, sums in zip(_BASES, self._sums):
            part = _modulo(sums[ends] - sums[starts])
            part *= _powers(pow(base, -1, _PRIME), self._size)[starts]
            both.append(_modulo(part))
        return mix(both[0] << np.uint64(31) | both[1])

    def windows(self, width: int) -> np.ndarray:
        """Hash of the slice of `width` bytes from every position that has one."""
        n = len(self._sums[0]) - width
        return self.of(slice(0, n), slice(width, None)) if n > 0 else np.zeros(0, np.uint64)


def byte_slices(batch: pa.RecordBatch, column: str, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch whose texts hold about `limit` bytes each; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def joined_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text or binary column and where each row begins; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]
