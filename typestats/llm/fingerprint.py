"""Polynomial fingerprints of byte strings that combine from the parts' fingerprints.

The hash of bytes b0..bn is b0*R^n + ... + bn modulo a prime, so that
hash(left + right) = hash(left) * R^len(right) + hash(right).  A long text is
cut into chunks whose hashes are found at once as one matrix product and then
combined with that rule.  Texts of any length are hashed in pieces of 1 MB, which
combine in the same way, so memory does not grow with the text.
"""

from __future__ import annotations

from functools import cache

import numpy as np

PRIMES = (2147483647, 2147483629)
BASES = (1000003, 998244353)
CHUNK = 1024
PIECE = 1 << 20


@cache
def _chunk_weights() -> np.ndarray:
    """Powers of both bases for one chunk, split in 16-bit halves so that float sums stay exact."""
    columns = []
    for base, prime in zip(BASES, PRIMES, strict=True):
        powers = np.array([pow(base, CHUNK - 1 - i, prime) for i in range(CHUNK)], dtype=np.int64)
        columns += [powers >> 16, powers & 0xFFFF]
    return np.stack(columns, axis=1).astype(np.float64)


def combine(left: tuple[int, int], right: tuple[int, int], right_length: int) -> tuple[int, int]:
    """Fingerprint of two byte strings put together, from their fingerprints and the second's length."""
    a, b = (
        (x * pow(base, right_length, prime) + y) % prime
        for x, y, base, prime in zip(left, right, BASES, PRIMES, strict=True)
    )
    return a, b


def fingerprint(data: bytes | memoryview | np.ndarray) -> tuple[int, int]:
    """Both hashes of a byte string.  Strings of unequal length can agree; compare lengths as well."""
    raw, whole = np.frombuffer(data, dtype=np.uint8), (0, 0)
    for at in range(0, len(raw), PIECE):
        piece = raw[at : at + PIECE]
        whole = combine(whole, _piece_hashes(piece), len(piece))
    return whole


def _piece_hashes(raw: np.ndarray) -> tuple[int, int]:
    n_chunks = -(-len(raw) // CHUNK)
    padded = np.zeros(n_chunks * CHUNK, dtype=np.float64)
    padded[len(padded) - len(raw) :] = raw  # leading zeros add nothing to the sum
    sums = (padded.reshape(n_chunks, CHUNK) @ _chunk_weights()).astype(np.int64)
    out = []
    for k, (base, prime) in enumerate(zip(BASES, PRIMES, strict=True)):
        hashes = ((sums[:, 2 * k] % prime << 16) + sums[:, 2 * k + 1]) % prime
        shift, total = pow(base, CHUNK, prime), 0
        for h in hashes.tolist():
            total = (total * shift + h) % prime
        out.append(total)
    return out[0], out[1]
