"""Hashing many pieces of text at once with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
# A random 64-bit number for each byte, from a fixed seed so that all tasks agree.
BYTE_CODES = np.random.Generator(np.random.PCG64(20240607)).integers(0, 2**64, 256, dtype=np.uint64)

_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64, kept for later calls."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, SLICE_BYTES), base, dtype=np.uint64)
        factors[0] = 1
        known = _powers[base] = np.multiply.accumulate(factors)
    return known[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_pieces(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of data[start:end] for every piece; pieces are in order, not empty and do not overlap."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    terms = BYTE_CODES[data] * _powers_of(_BASE, len(data))
    bounds = np.stack([starts, ends], axis=1).ravel()
    inner = bounds[:-1] if bounds[-1] == len(data) else bounds
    sums = np.add.reduceat(terms, inner)[::2]
    inverse = pow(_BASE, -1, 2**64)
    return mixed(sums * _powers_of(inverse, len(data))[starts] + (ends - starts).astype(np.uint64))


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of some megabytes: the first row, their bytes, and where each text starts and the last ends."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


class RollingHash:
    """64-bit hashes of any pieces of some bytes, from sums over all bytes before them."""

    def __init__(self, data: np.ndarray) -> None:
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * _powers_of(_BASE, len(data)), out=self.sums[1:])
        self.inverse = _powers_of(pow(_BASE, -1, 2**64), len(data))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of data[start:end] for every piece; pieces are not empty."""
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))

    def all_of(self, length: int) -> np.ndarray:
        """Hashes of all pieces of one length, in order; they are not scrambled."""
        return (self.sums[length:] - self.sums[:-length]) * self.inverse[: len(self.inverse) - length + 1]
