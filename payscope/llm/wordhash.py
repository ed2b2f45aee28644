"""Vectorised 64-bit hashes of words and word shingles over UTF-8 bytes.

Words are runs of bytes other than the ASCII white space 0x20 and 0x09-0x0D.
A word's hash comes from a prefix sum of ``byte * BASE**position`` modulo
2**64, so every word of a text is hashed in a few array operations.
"""

from __future__ import annotations

import numpy as np

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
MIX_A, MIX_B = U64(0xBF58476D1CE4E5B9), U64(0x94D049BB133111EB)

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_powers = {BASE: np.ones(1, U64), INVERSE: np.ones(1, U64)}


def powers(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64, grown by doubling and kept for the next text."""
    have = _powers[base]
    while len(have) < n:
        have = np.concatenate([have, have * U64(pow(base, len(have), 1 << 64))])
        _powers[base] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> U64(30))) * MIX_A
    h = (h ^ (h >> U64(27))) * MIX_B
    return h ^ (h >> U64(31))


def utf8(text: str | None, lower: bool = True) -> bytes:
    """UTF-8 bytes of a text (null: none), with A-Z lower-cased if asked."""
    data = (text or "").encode("utf-8", "surrogatepass")
    return data.lower() if lower else data


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end positions of the words in a byte array."""
    edge = np.flatnonzero(np.diff(IS_SPACE[data], prepend=True, append=True))
    return edge[::2], edge[1::2]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One well-mixed 64-bit hash per word, equal for equal words anywhere."""
    total = np.zeros(len(data) + 1, U64)
    np.cumsum((data.astype(U64) + U64(1)) * powers(BASE, len(data)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(INVERSE, len(data) + 1)[starts])


def join_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all runs of ``k`` consecutive words."""
    h = np.full(len(words) - k + 1, k, U64)
    for j in range(k):
        h = mix(h + words[j:len(words) - k + 1 + j])
    return h


def shingle_set(text: str | None, k: int) -> np.ndarray:
    """Sorted distinct hashes of the ``k``-word shingles of a lower-cased text.

    With fewer than ``k`` words the whole sequence is the one shingle; a text
    without words has none.
    """
    data = np.frombuffer(utf8(text), np.uint8)
    starts, ends = word_bounds(data)
    if not len(starts):
        return np.zeros(0, U64)
    return np.unique(join_hashes(word_hashes(data, starts, ends), min(k, len(starts))))
