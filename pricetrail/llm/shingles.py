"""Word shingles of texts as sets of 64-bit hashes.

``A``-``Z`` are lower-cased and words are runs of characters other than ASCII
white space. A text's set holds each distinct run of ``size`` consecutive words;
a text with fewer words has its whole word sequence as one; a text without words
has the empty set.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones((2, 1), dtype=np.uint64)


def _powers_to(n: int) -> np.ndarray:
    """Powers of the base and of its inverse modulo 2**64."""
    global _powers
    while _powers.shape[1] < n:
        k = _powers.shape[1]
        step = np.array([[pow(_BASE, k, 1 << 64)], [pow(_INVERSE, k, 1 << 64)]], dtype=np.uint64)
        _powers = np.concatenate([_powers, _powers * step], axis=1)
    return _powers


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective mix of 64-bit values, so that every bit depends on all."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def words(text: str) -> list[bytes]:
    return text.encode("utf-8").lower().split()


def shingle_hashes(text: str, size: int) -> np.ndarray:
    """Hashes of a text's shingles in order, repeats included."""
    return hashes_of(words(text), size)


def hashes_of(found: list[bytes], size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` words in a list of words."""
    if not found:
        return np.empty(0, dtype=np.uint64)
    plain = np.frombuffer(b" ".join(found) + b" ", dtype=np.uint8)
    powers = _powers_to(len(plain))
    sums = np.concatenate([np.zeros(1, np.uint64),
                           np.cumsum(powers[0, :len(plain)] * (plain.astype(np.uint64) + np.uint64(1)))])
    ends = np.flatnonzero(plain == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(size, len(found))
    starts, ends = starts[:len(found) - span + 1], ends[span - 1:]
    return mixed((sums[ends] - sums[starts]) * powers[1, starts])


def shingle_set(text: str, size: int) -> np.ndarray:
    """Sorted distinct shingle hashes of a text."""
    return np.unique(shingle_hashes(text, size))


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the intersection is at least ``percent`` of the union."""
    if not len(a) or not len(b) or 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)
