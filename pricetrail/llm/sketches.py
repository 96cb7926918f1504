"""MinHash samples of shingle sets, their band keys and their odd sketches.

An odd sketch flips one bit per MinHash sample. Two sets share a sample with
probability J, their Jaccard similarity, so the bits in which two sketches
differ count the samples that differ, and few differing bits mean a high J.
"""

from __future__ import annotations

import math

import numpy as np

from pricetrail.llm.shingles import mixed

SAMPLES = 512
MOST_BAND_ROWS = 4
MISSED = 3.3e-6
SKETCH_BITS = 2048
_SEEDS = mixed(np.arange(1, 2 * SAMPLES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FACTORS = (_SEEDS[:SAMPLES] | np.uint64(1)).astype(np.uint32)
_SHIFTS = _SEEDS[SAMPLES:].astype(np.uint32)
_SAMPLE_NO = np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)
_AT_ONCE = 64


def samples(shingles: np.ndarray) -> np.ndarray:
    """The least value of every sample's permutation over a non-empty set."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(low), _AT_ONCE):
        np.minimum(least, (low[at:at + _AT_ONCE, None] * _FACTORS + _SHIFTS).min(axis=0), out=least)
    return least


def bands_for(percent: int) -> tuple[int, int]:
    """Number and size of the bands of which sets this similar share at least one.

    They share none with a probability of at most ``MISSED``. Sets more than 80 %
    alike have the bands of 80 %.
    """
    for rows in range(MOST_BAND_ROWS, 0, -1):
        equal = (min(percent, 80) / 100) ** rows
        if equal > 0 and (bands := math.ceil(math.log(MISSED) / math.log1p(-equal))) * rows <= SAMPLES:
            return bands, rows
    raise ValueError(f"{SAMPLES} samples are too few to find sets that are {percent} % alike")


def band_keys(least: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per band; equal keys mean equal samples in that band."""
    keys = np.arange(bands, dtype=np.uint64)
    for row in least[:bands * rows].reshape(bands, rows).T:
        keys = mixed(keys ^ (row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    return keys.view(np.int64)


def odd_sketch(least: np.ndarray) -> np.ndarray:
    """The parity bitmap of the samples, as 64-bit integers."""
    bits = mixed(_SAMPLE_NO ^ least.astype(np.uint64)) % np.uint64(SKETCH_BITS)
    odd = np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS).astype(np.uint8) & 1
    return np.packbits(odd, bitorder="little").view(np.int64)


def most_differing_bits(similarity: float, deviations: float = 3.5) -> int:
    """Bits in which sketches of sets at least this similar differ at most.

    Allows for ``deviations`` standard deviations of the number of differing
    samples, and for as many of the collisions among flipped bits.
    """
    share = 1 - similarity
    differing = SAMPLES * share + deviations * math.sqrt(SAMPLES * share * similarity)
    return math.ceil(SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** (2 * differing)) + deviations)
