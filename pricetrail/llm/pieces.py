"""SentencePiece BPE ids of whole texts by a scan over chunks, and their decoding.

A text is read with a leading space and with spaces as U+2581. Its pieces are
those of the model's merges: of all neighbours that form a piece together, the
ones with the best score merge first, the left ones of equals. Characters without
a piece become their UTF-8 bytes. The ids are those of the SentencePiece library,
except that a U+2581 of the text itself becomes bytes, so that decoding restores
every text exactly.

A row of pieces is what the merges leave of a text exactly if they leave every
two neighbours side by side when these are merged alone. So a text longer than
``CHUNK`` characters can be split at any place. The state between two chunks is
the piece that ends at the cut or covers it. A chunk tells which states at its end
can follow which at its start; such relations are joined along a text, which
leaves one state at every cut, and then each chunk finds its own pieces without
the others. No task holds more than one chunk's text and the relations of one
document.

No piece goes on past a space that follows another character, so the stretches
between such places are solved once and looked up afterwards.

Null and empty texts have no ids. Repeated rows are encoded like any others.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush
from itertools import chain
from struct import pack

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.storage import keyed_texts, real_id, saved
from pricetrail.llm.tokenization import in_groups

CHUNK = 1 << 15
REACH = 16
CACHED = 200_000
PAIRS_CACHED = 1_000_000
SPACE, LITERAL = "▁", "\U0010ffff"
LONGEST_LEARNT = 32
LEARNT_AT_ONCE = 1 << 12


class PieceMerges:
    """All pairs of pieces that merge, to solve many short texts at once."""

    def __init__(self, pieces: dict[str, tuple[int, float]]):
        self._none = 1 + max(number for number, _ in pieces.values())
        self._of_character = np.full(0x110000, self._none, dtype=np.int32)
        pairs = []
        for name, (number, score) in pieces.items():
            if len(name) == 1:
                self._of_character[ord(name)] = number
            for k in range(1, len(name)):
                if name[:k] in pieces and name[k:] in pieces:
                    pairs.append((pieces[name[:k]][0] << 32 | pieces[name[k:]][0], -score, number))
        # The last pair stands for neighbours that do not merge.
        keys, costs, merged = zip(*sorted(pairs), (np.iinfo(np.int64).max, np.inf, self._none))
        self._keys, self._costs, self._merged = np.array(keys), np.array(costs), np.array(merged, dtype=np.int32)

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) << 32 | right
        place = np.searchsorted(self._keys, key)
        return np.where(self._keys[place] == key, place, len(self._keys) - 1)

    def ids(self, texts: list[str]) -> Iterator[bytes]:
        """Ids of each text; every character must be a piece."""
        counts = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        width, rows = int(counts.max()), np.arange(len(texts))
        found = self._of_character[np.array(texts, dtype=f"<U{width}").view(np.uint32).reshape(-1, width)]
        found[np.arange(width) >= counts[:, None]] = self._none
        out = np.zeros((len(texts), width), dtype="<u4")
        pairs = self._pairs(found[:, :-1], found[:, 1:])
        costs = self._costs[pairs]
        while len(rows) and costs.shape[1]:
            at, every = costs.argmin(axis=1), np.arange(len(rows))
            merging = costs[every, at] < np.inf
            out[rows[~merging], :found.shape[1]] = found[~merging]
            rows, at, found, pairs, costs = (x[merging] for x in (rows, at, found, pairs, costs))
            # Every row loses the right one of two neighbours, so all stay equally wide.
            every, kept = np.arange(len(rows)), np.ones(found.shape, dtype=bool)
            found[every, at] = self._merged[pairs[every, at]]
            kept[every, at + 1] = False
            found = found[kept].reshape(len(rows), found.shape[1] - 1)
            kept = np.ones(pairs.shape, dtype=bool)
            kept[every, at] = False
            pairs, costs = (x[kept].reshape(len(rows), x.shape[1] - 1) for x in (pairs, costs))
            counts[rows] -= 1
            for left in (at - 1, at):
                row = np.flatnonzero((left >= 0) & (left < pairs.shape[1]))
                place = left[row]
                pairs[row, place] = self._pairs(found[row, place], found[row, place + 1])
                costs[row, place] = self._costs[pairs[row, place]]
        out[rows, :found.shape[1]] = found
        plain, starts = out.tobytes(), 4 * width * np.arange(len(texts))
        for start, stop in zip(starts.tolist(), (starts + 4 * counts).tolist()):
            yield plain[start:stop]


class PieceEncoder:
    """The pieces of texts and parts of texts."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        numbers = range(model.get_piece_size())
        self._names = [model.id_to_piece(i) for i in numbers]
        self._pieces = {self._names[i]: (i, model.get_score(i)) for i in numbers
                        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        self._bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # An ASCII character without a piece has one byte, which serves as its piece.
        learnt = {chr(b): (self._bytes[b], 0.0) for b in range(128)} | self._pieces
        self._merges, self._learnt = PieceMerges(learnt), learnt.keys()
        self._byte_of = {i: b for b, i in enumerate(self._bytes)}
        self._solved: dict[str, bytes] = {}
        self._apart: dict[tuple[str, str], bool] = {}

    @staticmethod
    def readable(text: str) -> str:
        return SPACE + text.replace(SPACE, LITERAL).replace(" ", SPACE) if text else ""

    def merged(self, text: str) -> list[str]:
        """The parts of a text that its merges leave."""
        parts, size = list(text), len(text)
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        open_merges = [(-self._pieces[text[i:i + 2]][1], i, text[i:i + 2])
                       for i in range(size - 1) if text[i:i + 2] in self._pieces]
        heapify(open_merges)
        while open_merges:
            _, i, name = heappop(open_merges)
            j = after[i]
            if not parts[i] or j == size or parts[i] + parts[j] != name:
                continue
            parts[i], parts[j], after[i] = name, "", after[j]
            if after[i] < size:
                before[after[i]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right < size:
                    found = self._pieces.get(parts[left] + parts[right])
                    if found:
                        heappush(open_merges, (-found[1], left, parts[left] + parts[right]))
        return [part for part in parts if part]

    def _ids(self, parts: Iterable[str]) -> bytes:
        ids: list[int] = []
        for part in parts:
            if part in self._pieces:
                ids.append(self._pieces[part][0])
            else:
                ids += [self._bytes[b] for b in part.replace(LITERAL, SPACE).encode("utf-8")]
        return pack(f"<{len(ids)}I", *ids)

    def _best(self, text: str) -> bytes:
        return self._ids(self.merged(text))

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether the merges leave two pieces side by side."""
        found = self._apart.get((left, right))
        if found is None:
            if len(self._apart) > PAIRS_CACHED:
                self._apart.clear()
            found = self._apart[left, right] = self.merged(left + right) == [p for p in (left, right) if p]
        return found

    def begins(self, text: str, begin: int, start: int, stop: int, seen: dict | None = None) -> list[int | None]:
        """Where the piece that ends at each place begins, if the one before ``start`` is at ``begin``.

        Pieces begin before ``stop``. At most one piece can end at a place, and the
        last ``REACH`` places decide how it goes on; ``seen`` holds such places of
        other beginnings, whose rest is then taken over.
        """
        found: list[int | None] = [None] * (min(len(text), stop + REACH) + 1)
        found[start] = begin
        for at in range(start, stop):
            if seen is not None and at % REACH == 0 and at >= start + REACH:
                known = seen.setdefault((at, *found[at - REACH + 1:at + 1]), found)
                if known is not found:
                    found[at:] = known[at:]
                    break
            if found[at] is None:
                continue
            last = text[found[at]:at]
            for end in range(at + 1, min(len(text), at + REACH) + 1):
                part = text[at:end]
                if (end == at + 1 or part in self._pieces) and self._stay_apart(last, part):
                    found[end] = at
        return found

    def _traced(self, text: str, found: list[int | None], start: int, end: int) -> bytes:
        parts = []
        while end > start:
            parts.append(text[found[end]:end])
            end = found[end]
        return self._ids(reversed(parts))

    def learn(self, stretches: Iterable[str]) -> None:
        """Solve all short stretches of characters that are ASCII or have a piece."""
        if len(self._solved) > CACHED:
            self._solved.clear()
        unseen = sorted((s for s in set(stretches) if s not in self._solved and len(s) <= LONGEST_LEARNT
                         and self._learnt >= set(s)), key=len)
        for at in range(0, len(unseen), LEARNT_AT_ONCE):
            part = unseen[at:at + LEARNT_AT_ONCE]
            self._solved.update(zip(part, self._merges.ids(part)))

    def solve(self, stretch: str) -> bytes:
        """Ids of a stretch that no piece leaves."""
        if stretch not in self._solved:
            if len(self._solved) > CACHED:
                self._solved.clear()
            found = self._best(stretch)
            if len(stretch) > 200:
                return found
            self._solved[stretch] = found
        return self._solved[stretch]

    @staticmethod
    def stretches(text: str) -> list[str]:
        """Parts between the places that no piece crosses."""
        first, *rest = text.split(SPACE)
        parts, spaces = [first] if first else [], ""
        for part in rest:
            spaces += SPACE
            if part:
                parts.append(spaces + part)
                spaces = ""
        return parts + [spaces] if spaces else parts

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text, in order."""
        for group in in_groups(texts):
            split = [self.stretches(self.readable(t)) for t in group]
            self.learn(chain.from_iterable(split))
            for stretches in split:
                yield b"".join(map(self.solve, stretches))

    @staticmethod
    def _parts(text: str, start: int, stop: int) -> tuple[int, int]:
        """The first and last place within a chunk that no piece crosses, or its end."""
        is_cut = lambda i: text[i] == SPACE != text[i - 1]
        first = next(filter(is_cut, range(start + 1, min(stop, start + REACH * 64))), stop)
        return first, next(filter(is_cut, range(stop - 1, first, -1)), first)

    def _states(self, text: str, cut: int) -> list[int]:
        """All pieces that may end at a cut or cover it, as numbers.

        A number is ``REACH`` times the piece's length before the cut, plus that
        after it; 0 is the start of a text.
        """
        return [back * REACH + ahead for back in range(1, min(cut, REACH) + 1)
                for ahead in range(min(REACH - back, len(text) - cut) + 1)
                if back + ahead == 1 or text[cut - back:cut + ahead] in self._pieces] if cut else [0]

    def transfer(self, text: str, start: int, size: int) -> np.ndarray:
        """Pairs of states at a chunk's start and end that its pieces can connect.

        The chunk begins at ``start``; ``text`` also has the characters before and
        after it that a piece may reach.
        """
        stop = start + size
        first, last = self._parts(text, start, stop)
        ends = lambda found: [(stop - found[end]) * REACH + end - stop for end in range(stop, len(found))
                              if found[end] is not None and found[end] < stop]
        tail = ends(self.begins(text, last, last, stop)) if first < stop else []
        pairs, seen = [], {}
        for state in self._states(text, start):
            back, ahead = divmod(state, REACH)
            found = self.begins(text, start - back, start + ahead, first, seen)
            pairs += [(state, end) for end in (ends(found) if first == stop else tail if found[first] is not None else [])]
        return np.array(pairs, dtype=np.int16).reshape(-1, 2)

    def between(self, text: str, start: int, size: int, state: int, end: int) -> bytes:
        """Ids of the pieces that begin in a chunk, given the states at its cuts."""
        stop, (back, ahead) = start + size, divmod(state, REACH)
        first, last = self._parts(text, start, stop)
        head = self.begins(text, start - back, start + ahead, first)
        if first == stop:
            return self._traced(text, head, start + ahead, stop + end % REACH)
        middle = self.stretches(text[first:last])
        self.learn(middle)
        return (self._traced(text, head, start + ahead, first) + b"".join(map(self.solve, middle))
                + self._traced(text, self.begins(text, last, last, stop), last, stop + end % REACH))

    def decode(self, ids: bytes) -> str:
        parts = []
        for i in np.frombuffer(ids, dtype="<u4").tolist():
            byte = self._byte_of.get(i)
            parts.append(self._names[i].replace(SPACE, " ").encode() if byte is None else bytes([byte]))
        return b"".join(parts).decode("utf-8")[1:]


_ENCODERS: dict[str, PieceEncoder] = {}


def piece_encoder(path: str) -> PieceEncoder:
    if path not in _ENCODERS:
        _ENCODERS[path] = PieceEncoder(path)
    return _ENCODERS[path]


def states_at_cuts(relations: list[np.ndarray]) -> list[int]:
    """The state at every cut of a text, its start and end included."""
    reached = [np.zeros(1, dtype=np.int16)]
    for pairs in relations:
        reached.append(np.unique(pairs[np.isin(pairs[:, 0], reached[-1]), 1]))
    states = [int(next(s for s in reached[-1] if s % REACH == 0))]
    for before, pairs in zip(reached[-2::-1], reversed(relations)):
        states.append(int(next(a for a, b in pairs if b == states[-1] and a in before)))
    return states[::-1]


def encode_pieces(docs: DataFrame, path: str, chunk: int = CHUNK) -> DataFrame:
    """``row, doc_id, part, whole, ids``: the ids of every text in one or more parts.

    ``whole`` says that a text has one part only; else ``row`` tells rows of the
    same ``doc_id`` apart. Ids are little-endian unsigned 32-bit integers.
    """

    def encode(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": list(piece_encoder(path).encode(batch["text"]))})

    def split(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"].tolist(), map(PieceEncoder.readable, batch["text"])):
                out += [(row, doc_id, k, min(chunk, len(text) - at), min(at, REACH),
                         text[max(0, at - REACH):at + chunk + REACH])
                        for k, at in enumerate(range(0, len(text), chunk))]
                row += 1
            yield pd.DataFrame(out, columns=["row", "doc_id", "part", "size", "start", "text"])

    def transfers(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"row": batch["row"], "part": batch["part"], "pairs": [
                piece_encoder(path).transfer(*chunk).tobytes()
                for chunk in zip(batch["text"], batch["start"], batch["size"])]})

    def states(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("part")
        found = states_at_cuts([np.frombuffer(p, dtype=np.int16).reshape(-1, 2) for p in frame["pairs"]])
        return pd.DataFrame({"row": frame["row"], "part": frame["part"], "state": found[:-1], "end": found[1:]})

    def trace(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"row": batch["row"], "doc_id": batch["doc_id"], "part": batch["part"], "ids": [
                piece_encoder(path).between(*chunk) for chunk in zip(
                    batch["text"], batch["start"], batch["size"], batch["state"], batch["end"])]})

    texts = keyed_texts(docs)
    giant = saved(texts.where(F.length("text") >= chunk).mapInPandas(
        split, "row long, doc_id long, part long, size long, start long, text string"), "text-parts")
    cuts = (giant.mapInPandas(transfers, "row long, part long, pairs binary")
            .groupBy("row").applyInPandas(states, "row long, part long, state long, end long"))
    traced = giant.join(cuts, ["row", "part"]).mapInPandas(trace, "row long, doc_id long, part long, ids binary")
    short = texts.where(F.length("text") < chunk).mapInPandas(encode, "doc_id long, ids binary")
    return (short.select(F.lit(None).cast("long").alias("row"), "doc_id", F.lit(0).cast("long").alias("part"),
                         F.lit(True).alias("whole"), "ids")
            .union(traced.select("row", "doc_id", "part", F.lit(False), "ids")).withColumn("doc_id", real_id()))


def decode_pieces(encoded: DataFrame, path: str) -> DataFrame:
    """``doc_id, text, ids`` from the parts that ``encode_pieces`` returns."""

    def decode(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(text=[piece_encoder(path).decode(ids) for ids in batch["ids"]])

    joined = (encoded.where(~F.col("whole")).groupBy("row", "doc_id").agg(
        F.array_sort(F.collect_list(F.struct("part", "ids"))).alias("parts"))
        .select("doc_id", F.aggregate("parts", F.lit(b""), lambda a, p: F.concat(a, p["ids"])).alias("ids")))
    return encoded.where("whole").select("doc_id", "ids").union(joined).mapInPandas(
        decode, "doc_id long, ids binary, text string")
