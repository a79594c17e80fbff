"""Word shingles of texts as sets of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from typestats.llm.bytehash import hash_pieces, mixed, text_slices

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_BREAK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the first word of each text, plus the count, for texts side by side."""
    inside = ~IS_BREAK[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins[edges] = inside[edges]  # a word never runs on into the next text
    finishes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of `size` words, lower-cased in A-Z.

    A shorter text has one shingle of all its words; a text without words has none.
    """
    for _, data, offsets in text_slices(texts):
        data = LOWER[data]
        starts, ends, firsts = words(data, offsets)
        hashes = hash_pieces(data, starts, ends)
        runs = np.zeros(len(hashes), np.uint64)
        for i in range(size):
            runs[: len(runs) - i] += mixed(hashes[i:] + np.uint64(i + 1)) if i < len(runs) else np.uint64(0)
        runs = mixed(runs)
        for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
            if b - a >= size:
                yield np.unique(runs[a : b - size + 1])
            elif b > a:
                part = mixed(hashes[a:b] + np.arange(1, b - a + 1, dtype=np.uint64))
                yield mixed(part.sum(dtype=np.uint64, keepdims=True))
            else:
                yield np.zeros(0, np.uint64)
