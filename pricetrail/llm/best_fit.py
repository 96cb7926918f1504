"""Packing of whole documents into few sequences, large ones matched first.

Only lengths matter for a good packing, and there are at most ``capacity``
different ones. So the documents are encoded and counted by length, the driver
plans how many sequences hold which lengths, and every document then takes the
next free place planned for its length. The plan is that of one packer that sees
all documents, though no task holds more than its own.

Planning takes equal sequences at once:

1. Pieces above a third of the capacity fit at most twice into a sequence. From
   the longest down, each is matched with the longest other one that still fits,
   which leaves as few sequences as possible.
2. Smaller pieces follow, the longest first, each into the narrowest gap that
   holds it, and into a new sequence only if there is none.

Documents longer than the capacity are cut into full sequences and a rest. Null
texts count as empty and hold the end id alone. Rows that share a ``doc_id`` are
packed like any others; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import struct
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.llm.storage import bounded, keyed_texts, real_id, saved
from pricetrail.llm.tokenization import text_encoder

ROWS = 5_000
BATCH_BYTES = 8 << 20
PIECES = "doc_id long, piece int, start long, length long, ids binary, part int, nth long"


class SequencePlan:
    """Places for ``counts[length]`` pieces of each length.

    ``entries`` are runs of places ``(length, first, copies, sequence, offset)``:
    the pieces of a length from number ``first`` on lie ``copies`` to a sequence,
    from ``sequence`` and ``offset`` on. ``sequences`` is the number of sequences.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self._capacity, self._placed = capacity, Counter()
        self._gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.entries: list[tuple[int, int, int, int, int]] = []
        self.sequences = 0
        left = {length: n for length, n in counts.items() if n}
        self._match({k: n for k, n in left.items() if 3 * k > capacity})
        for length in sorted((k for k in left if 3 * k <= capacity), reverse=True):
            self._fill(length, left[length])

    def _open(self, n: int) -> int:
        self.sequences += n
        return self.sequences - n

    def _place(self, length: int, copies: int, sequence: int, n: int, gap: int) -> int:
        """Put ``copies`` pieces into each of ``n`` sequences; returns the gap left."""
        self.entries.append((length, self._placed[length], copies, sequence, self._capacity - gap))
        self._placed[length] += n * copies
        return gap - copies * length

    def _match(self, left: dict[int, int]) -> None:
        lengths = sorted(left)
        while lengths:
            length = lengths[-1]
            at = bisect_right(lengths, self._capacity - length) - 1
            other = lengths[at] if at >= 0 else 0
            if other == length and left[length] == 1:
                other = lengths[at - 1] if at else 0
            pairs = left[length] // 2 if other == length else min(left[length], left.get(other, left[length]))
            first = self._open(pairs)
            gap = self._place(length, 1, first, pairs, self._capacity)
            if other:
                gap = self._place(other, 1, first, pairs, gap)
                left[other] -= pairs
            left[length] -= pairs
            self._gaps[gap].append((first, pairs))
            lengths = [k for k in lengths if left[k]]

    def _fill(self, length: int, n: int) -> None:
        for gap in range(length, self._capacity + 1):
            fit, groups = gap // length, self._gaps.get(gap)
            while groups and n:
                sequence, held = groups.pop()
                used, copies = (min(held, n // fit), fit) if n >= fit else (1, n)
                if used < held:
                    groups.append((sequence + used, held - used))
                rest = self._place(length, copies, sequence, used, gap)
                self._gaps[rest].append((sequence, used))
                n -= used * copies
            if not n:
                return
        held = -(-n // (self._capacity // length))
        self._gaps[self._capacity].append((self._open(held), held))
        self._fill(length, n)

    def places(self):
        """A function from arrays of lengths and numbers to sequences and offsets."""
        runs = np.array(sorted(self.entries), dtype=np.int64).reshape(-1, 5)
        keys = (runs[:, 0] << 44) + runs[:, 1]

        def find(length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            run = runs[np.searchsorted(keys, (length << 44) + number, side="right") - 1]
            turn, copy = np.divmod(number - run[:, 1], run[:, 2])
            return run[:, 3] + turn, run[:, 4] + copy * length

        return find


def cut_pieces(docs: DataFrame, tokenizer: str, cut: str, end_id: int, capacity: int) -> DataFrame:
    """Encode whole texts and cut the long ones.

    Each piece knows its task (``part``) and how many pieces of its length this
    task had before (``nth``).
    """
    end = struct.pack("<I", end_id)
    names = [c.split()[0] for c in PIECES.split(", ")]

    def encode(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = text_encoder(tokenizer, cut), TaskContext.get().partitionId()
        met, rows, size = Counter(), [], 0
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].tolist(), encoder.encode(batch["text"])):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    length = len(own) // 4
                    rows.append((doc_id, piece, at // 4, length, own, part, met[length]))
                    met[length] += 1
                size += len(ids)
                if size >= BATCH_BYTES or len(rows) >= ROWS:
                    yield pd.DataFrame(rows, columns=names)
                    rows, size = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=names)

    return keyed_texts(docs).mapInPandas(encode, PIECES)


def pack_best_fit(docs: DataFrame, tokenizer: str, cut: str, end_id: int,
                  capacity: int = 2048) -> DataFrame:
    """Pack encoded documents into as few sequences of ``capacity`` ids as possible.

    Returns one row per piece with its ids (little-endian unsigned 32 bit), its
    number and place in its document (``piece``, ``start``) and its place in its
    sequence (``offset``).
    """
    pieces = saved(cut_pieces(docs, tokenizer, cut, end_id, capacity), "pieces", compression="zstd")
    counts = saved(pieces.groupBy("length", "part").agg(F.count("*").alias("n")), "lengths")
    plan = SequencePlan(dict(counts.groupBy("length").agg(F.sum("n")).collect()), capacity)
    find = plan.places()

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = find(length.to_numpy(), number.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = saved(counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")),
                   "lengths-before")
    return (pieces.join(bounded(before), ["length", "part"])
            .withColumn("place", place("length", F.col("before") + F.col("nth")))
            .select(real_id(), "piece", "start", "length", "place.sequence_id", "place.offset", "ids"))
