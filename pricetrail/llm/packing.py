"""Packing of token sequences by reciprocal classes.

A piece of length L belongs to class k = capacity // L: exactly k such pieces
fit into one sequence. Every worker keeps one open sequence per class and closes
it after k pieces, so no worker needs to know what another one holds and no row
is shuffled.

Classes alone would pad a lot, so texts are cut first. Whole sequences are cut
off a long text. Of what remains, a piece stays whole if its class wastes at
most 1/64 of a sequence; otherwise the longest length capacity // k that fits is
cut off, which fills its class without padding, and the rest is treated alike.
What remains rapidly shrinks, so a text is cut into a few pieces only. The
sequences still open when a worker's rows end are joined and cut at capacity, so
a worker leaves one padded sequence.

Null texts count as empty and hold the end id alone. Rows that share a
``doc_id`` are packed like any others. An empty table gives no rows; other
columns are ignored.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from pricetrail.llm.storage import keyed_texts, real_id
from pricetrail.llm.tokenization import text_encoder

WASTE = 64
ROWS = 20_000
BATCH_BYTES = 8 << 20
PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
          "offset long, ids binary")


def cut_lengths(n: int, capacity: int) -> list[int]:
    """Lengths into which a text of ``n`` ids is cut."""
    cuts = [capacity] * (n // capacity)
    n %= capacity
    while n:
        k = capacity // n
        piece = n if (capacity - k * n) * WASTE <= capacity else capacity // (k + 1)
        cuts.append(piece)
        n -= piece
    return cuts


class HarmonicPacker:
    """Fills sequences of ``capacity`` ids; ``closed`` yields their pieces.

    A piece is ``[doc_id, start, length, doc_tokens, ids]``.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._open: dict[int, list[list]] = {}

    def add(self, doc_id: int, ids: bytes) -> Iterator[list[list]]:
        """Cut one document and yield every sequence that it completes."""
        start, n = 0, len(ids) // 4
        for length in cut_lengths(n, self._capacity):
            k = self._capacity // length
            held = self._open.setdefault(k, [])
            held.append([doc_id, start, length, n, ids[4 * start:4 * (start + length)]])
            start += length
            if len(held) == k:
                yield self._open.pop(k)

    def rest(self) -> Iterator[list[list]]:
        """Join the open sequences and cut them at capacity."""
        held, free = [], self._capacity
        for k in sorted(self._open):
            for doc_id, start, length, n, ids in self._open[k]:
                while length:
                    part = min(length, free)
                    held.append([doc_id, start, part, n, ids[:4 * part]])
                    start, length, ids, free = start + part, length - part, ids[4 * part:], free - part
                    if not free:
                        yield held
                        held, free = [], self._capacity
        if held:
            yield held
        self._open = {}


def pack_documents(docs: DataFrame, tokenizer: str, cut: str, end_id: int,
                   capacity: int = 1024) -> DataFrame:
    """Encode whole texts and pack them into sequences of ``capacity`` ids.

    Returns one row per piece with its ids (little-endian unsigned 32 bit), the
    place in its document (``start``) and in its sequence (``offset``).
    """
    end = struct.pack("<I", end_id)
    names = [c.split()[0] for c in PIECES.split(", ")]

    def pack(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, packer = text_encoder(tokenizer, cut), HarmonicPacker(capacity)
        sequence, rows, size = TaskContext.get().partitionId() << 40, [], 0

        def place(pieces: list[list]) -> int:
            nonlocal sequence
            offset = 0
            for doc_id, start, length, n, ids in pieces:
                rows.append((doc_id, start, length, n, sequence, offset, ids))
                offset += length
            sequence += 1
            return 4 * offset

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].tolist(), encoder.encode(batch["text"])):
                for pieces in packer.add(doc_id, ids + end):
                    size += place(pieces)
                if size >= BATCH_BYTES or len(rows) >= ROWS:
                    yield pd.DataFrame(rows, columns=names)
                    rows, size = [], 0
        for pieces in packer.rest():
            place(pieces)
        if rows:
            yield pd.DataFrame(rows, columns=names)

    return keyed_texts(docs).mapInPandas(pack, PIECES).withColumn("doc_id", real_id())
