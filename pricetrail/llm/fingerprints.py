"""Fingerprints of texts from prefix polynomial hashes.

The prefix hash of position i sums (code point + 1) * base**j over all j < i,
modulo two primes. The difference of two prefix hashes stands for the span
between them, so equal spans are recognised in constant time wherever they lie,
and a binary search finds how far two texts agree.

A fingerprint keeps the prefix hashes at the start, at the end and at about 32 to
64 cuts between them, which the characters behind a cut choose. So the spans
between cuts can be compared by the fingerprints alone, and an insertion changes
only the span that it lies in. Longer texts have coarser cuts; of two texts, the
coarser cuts are compared. The likeness of two fingerprints is the share of the
longer text in spans that both have, repeated spans as often as both have them.
Texts too short for a cut are alike only if they are equal.

Null and empty texts have the same fingerprint and a likeness of 1.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.shingles import mixed
from pricetrail.llm.storage import NO_ID, in_small_batches, real_id

PRIMES = (2147483647, 2147483629)
BASES = (911382323, 972663749)
WINDOW = 8
MOST_CUTS = 64
LEAST_COARSENESS = 3
ALWAYS = 255
_STORED = np.dtype([("place", "<u4"), ("stays", "u1"), ("first", "<u4"), ("second", "<u4")])
_powers = {inverse: np.ones((2, 1), dtype=np.uint64) for inverse in (False, True)}


def _powers_to(n: int, inverse: bool = False) -> np.ndarray:
    """Powers of the bases, or of their inverses, modulo the primes."""
    while _powers[inverse].shape[1] < n:
        k = _powers[inverse].shape[1]
        _powers[inverse] = np.stack([np.concatenate([row, row * np.uint64(pow(b, -k if inverse else k, p)) % np.uint64(p)])
                                     for row, b, p in zip(_powers[inverse], BASES, PRIMES)])
    return _powers[inverse]


class PrefixHashes:
    """Prefix hashes of one text; answers equality of any two spans."""

    def __init__(self, text: str):
        points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64) + np.uint64(1)
        self.sums = np.zeros((2, len(points) + 1), dtype=np.uint64)
        for k, prime in enumerate(PRIMES):
            terms = points * _powers_to(len(points))[k, :len(points)] % np.uint64(prime)
            self.sums[k, 1:] = np.cumsum(terms) % np.uint64(prime)

    def __len__(self) -> int:
        return self.sums.shape[1] - 1

    def span(self, start: int, end: int, shift: int = 0) -> tuple[int, int]:
        """The hash of a span as if it began ``shift`` places later."""
        return tuple(int(s[end] + np.uint64(p) - s[start]) * pow(b, shift, p) % p
                     for s, b, p in zip(self.sums, BASES, PRIMES))

    def common_extension(self, i: int, other: PrefixHashes, j: int) -> int:
        """How many characters from ``i`` agree with those of ``other`` from ``j``."""
        low, high = 0, min(len(self) - i, len(other) - j)
        while low < high:
            mid = (low + high + 1) // 2
            if self.span(i, i + mid, max(0, j - i)) == other.span(j, j + mid, max(0, i - j)):
                low = mid
            else:
                high = mid - 1
        return low

    def cuts(self, coarseness: int) -> tuple[np.ndarray, np.ndarray]:
        """Places that the text itself chooses, and the coarseness up to which each stays.

        A place counts if the hash of the ``WINDOW`` characters from it ends in at
        least ``coarseness`` zero bits.
        """
        prime, sums = np.uint64(PRIMES[0]), self.sums[0]
        count = max(0, len(self) - WINDOW + 1)
        spans = (sums[WINDOW:] + prime - sums[:count]) % prime if count else sums[:0]
        hashes = mixed(spans * _powers_to(count, inverse=True)[0, :count] % prime)
        places = np.flatnonzero(hashes & np.uint64((1 << coarseness) - 1) == 0)
        lowest = hashes[places] & (~hashes[places] + np.uint64(1))
        return places, np.log2(np.maximum(lowest, np.uint64(1)).astype(np.float64)).astype(np.int64)


@dataclass(frozen=True)
class Fingerprint:
    """Prefix hashes of a text at its start, its cuts and its end."""

    places: np.ndarray
    stays: np.ndarray
    sums: np.ndarray
    coarseness: int

    @staticmethod
    def of(text: str | PrefixHashes) -> Fingerprint:
        hashes = PrefixHashes(text) if isinstance(text, str) else text
        n, coarseness = len(hashes), LEAST_COARSENESS
        while n >> coarseness > MOST_CUTS:
            coarseness += 1
        places, stays = hashes.cuts(coarseness)
        # The cuts of a repetitive text come in large groups of equal windows.
        while len(places) > 2 * MOST_CUTS:
            coarseness += 1
            places, stays = places[stays >= coarseness], stays[stays >= coarseness]
        inside = places > 0
        places = np.concatenate([[0], places[inside], [n]])
        return Fingerprint(places, np.concatenate([[ALWAYS], stays[inside], [ALWAYS]]),
                           hashes.sums[:, places], coarseness)

    def __str__(self) -> str:
        rows = np.empty(len(self.places), dtype=_STORED)
        rows["place"], rows["stays"], (rows["first"], rows["second"]) = self.places, self.stays, self.sums
        return f"{self.coarseness}:" + b64encode(rows.tobytes()).decode("ascii")

    @staticmethod
    def read(stored: str) -> Fingerprint:
        coarseness, rows = stored.split(":")
        rows = np.frombuffer(b64decode(rows), dtype=_STORED)
        return Fingerprint(rows["place"].astype(np.int64), rows["stays"].astype(np.int64),
                           np.stack([rows["first"], rows["second"]]).astype(np.uint64), int(coarseness))

    def spans(self, coarseness: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and length of each span between neighbouring cuts, wherever it lies."""
        kept = self.stays >= coarseness
        places, sums = self.places[kept], self.sums[:, kept]
        back = _powers_to(int(places[-1]) + 1, inverse=True)[:, places[:-1]]
        primes = np.array(PRIMES, dtype=np.uint64)[:, None]
        first, second = (sums[:, 1:] + primes - sums[:, :-1]) % primes * back % primes
        return first << np.uint64(32) | second, np.diff(places)


def likeness(a: Fingerprint, b: Fingerprint) -> float:
    """Share of the longer text in spans that both texts have."""
    longer = max(int(a.places[-1]), int(b.places[-1]))
    if not longer:
        return 1.0
    coarseness = max(a.coarseness, b.coarseness)
    (own, lengths), (others, _) = a.spans(coarseness), b.spans(coarseness)
    keys, first, times = np.unique(own, return_index=True, return_counts=True)
    found, again = np.unique(others, return_counts=True)
    _, i, j = np.intersect1d(keys, found, assume_unique=True, return_indices=True)
    return int((np.minimum(times[i], again[j]) * lengths[first[i]]).sum()) / longer


def compare_texts(rows: DataFrame, others: list[str], digests: Iterable[str] = ()) -> DataFrame:
    """Fingerprints of ``text`` and of the columns ``others``, and their likeness.

    Returns ``doc_id``, ``n_chars`` and ``fingerprint``, then for each other
    column ``<name>_fingerprint``, the likeness ``near_<name>`` and
    ``same_start_<name>``, the number of characters before the first difference,
    and ``<name>_sha256`` for those in ``digests``. Every row is compared by itself,
    repeated ids included.
    """
    in_small_batches(rows.sparkSession)

    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = {"doc_id": batch["doc_id"], "n_chars": [], "fingerprint": []}
            out |= {f"{kind}{name}{end}": [] for name in others
                    for kind, end in (("", "_fingerprint"), ("near_", ""), ("same_start_", ""))}
            # The prefix hashes of one row at a time are held.
            for text, *rest in zip(batch["text"], *(batch[name] for name in others)):
                own = PrefixHashes(text)
                mark = Fingerprint.of(own)
                out["n_chars"].append(len(own))
                out["fingerprint"].append(str(mark))
                for name, other in zip(others, map(PrefixHashes, rest)):
                    other_mark = Fingerprint.of(other)
                    out[f"{name}_fingerprint"].append(str(other_mark))
                    out[f"near_{name}"].append(likeness(mark, other_mark))
                    out[f"same_start_{name}"].append(own.common_extension(0, other, 0))
            for name in others:
                if name in digests:
                    out[f"{name}_sha256"] = [sha256(t.encode("utf-8")).hexdigest() for t in batch[name]]
            yield pd.DataFrame(out)

    schema = "doc_id long, n_chars long, fingerprint string" + "".join(
        f", {n}_fingerprint string, near_{n} double, same_start_{n} long" + (f", {n}_sha256 string" if n in digests else "") for n in others)
    texts = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ["text", *others]]
    return rows.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), *texts
                       ).mapInPandas(compare, schema).withColumn("doc_id", real_id())
