"""Language-model scores from a probabilistic suffix tree over words and characters.

``A``-``Z`` are lower-cased; the tokens of a text are its words (runs of
characters other than ASCII white space) and one end. Every token is predicted
from the longest kept sequence of words before it (see ``word_contexts``). These
contexts have no greatest length or number: they grow with the training texts.

The empty context gives a known word its share of the training tokens, less a part
u for new words, where u is the share of tokens that occur once, which estimates
how often a new word comes up. New words are spelt, and words seen less than
``LEAST_FOLLOWED`` times may be spelt as well: they are read as bytes, each word
followed by a space and the last one by the end mark too, every byte predicted
from the up to four before it. A spelling context is kept if it makes up at least
1 in 10,000 of the bytes and its next bytes diverge from those after its suffix by
at least ``GAIN`` bits in total. Their distributions are smoothed with that of the
longest kept suffix. Spelling contexts tell 64 classes of bytes apart, so that a
table gives the longest kept suffix of any four bytes at once.

The same word counts give each text's unigram score with add-one smoothing. At
most 50,000 words can make up 1 in 50,000 tokens each; their counts go to every
worker, as do the contexts and up to half a million of their most frequent next words.
The many rare words and next words are joined by shuffle.

Null texts count as empty and have only the end token. Every row is scored by
itself, repeated ids included. Without training texts all bytes are equally
likely and no word is known.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.shingles import words
from pricetrail.llm.storage import collected, keyed_texts, real_id, saved
from pricetrail.llm.word_contexts import LEAST_FOLLOWED, Counts, contexts_before, grow_contexts, joined, word_keys

DEPTH = 4
LEAST_SHARE = 1e-4
GAIN = 200.0
FREQUENT_SHARE = 1 / 50_000
HELD_NEXT_WORDS = 500_000
FILTER_BITS = 27

# Classes of bytes in a context: letters a-z, space, end, digits, three sentence
# marks, everything else, and 32 classes for the later bytes of UTF-8 characters.
_CLASS = np.full(256, 31, dtype=np.uint32)
_CLASS[97:123] = np.arange(26)
_CLASS[[32, 10]] = 26, 27
_CLASS[48:58] = 28
_CLASS[[46, 44]] = 29, 30
_CLASS[128:192] = 32 + np.arange(64) % 32


def as_bytes(text: str) -> np.ndarray:
    """The bytes that the model reads, after ``DEPTH`` end marks."""
    return np.frombuffer(b"\n" * DEPTH + b" ".join([*words(text), b"\n"]), dtype=np.uint8)


def contexts(read: np.ndarray) -> np.ndarray:
    """The class code of the ``DEPTH`` bytes before each predicted byte."""
    classes = _CLASS[read]
    code = np.zeros(len(read) - DEPTH, dtype=np.uint32)
    for k in range(DEPTH):
        code = (code << np.uint32(6)) | classes[k:k + len(code)]
    return code


def corpus_counts(docs: DataFrame) -> DataFrame:
    """``kind, key, n, weight`` of all that the training texts teach.

    Words (0), spelling contexts with their next byte (1), next words of word
    contexts (2) and the contexts of one (3), two (4) and more words. Weights are
    log10 probabilities of words and what is added to them after a context.
    """

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kinds = Counts(0), Counts(1)
        for batch in batches:
            if len(batch):
                kinds[0].add(word_keys(batch["text"])[0])
            for text in batch["text"]:
                read = as_bytes(text)
                kinds[1].add((contexts(read) << np.uint32(8)) | read[DEPTH:])
            for kind in kinds:
                yield from kind.frames()
        for kind in kinds:
            yield from kind.frames(last=True)

    counts = saved(keyed_texts(docs).mapInPandas(count, "kind int, key long, n long")
                   .groupBy("kind", "key").agg(F.sum("n").alias("n")), "word-counts")
    total, _, unseen = _word_totals(counts)
    share = (1 - unseen) * F.col("n") / max(1, total)
    levels, next_words = grow_contexts(docs, counts.where("kind = 0").select("key", "n", share.alias("share")))
    found = counts.withColumn("weight", F.when(F.col("kind") == 0, F.log10(share)))
    for kind, rows in [*((2, rows) for rows in next_words), *enumerate(levels, 3)]:
        found = found.union(rows.select(F.lit(kind), *rows.columns))
    return found


def _word_totals(counts: DataFrame) -> tuple[int, int, float]:
    """All and distinct training tokens, and the probability of a new word."""
    total, distinct, once = counts.where("kind = 0").agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1)).first()
    return total, distinct, (once + 1) / (total + 2)


@dataclass
class SuffixTree:
    """Log10 probabilities of the 256 bytes after each kept context."""

    levels: list[np.ndarray] = field(default_factory=lambda: [np.zeros(1, np.int64)])
    log_probabilities: np.ndarray = field(default_factory=lambda: np.full((1, 256), -np.log10(256), np.float32))

    def longest_kept(self) -> np.ndarray:
        """For every code of ``DEPTH`` classes, the row of its longest kept suffix."""
        rows, start = np.zeros(1 << 6 * DEPTH, dtype=np.uint16), 1
        for level, kept in enumerate(self.levels[1:], 1):
            rows.reshape(-1, 1 << 6 * level)[:, kept] = np.arange(start, start + len(kept), dtype=np.uint16)
            start += len(kept)
        return rows


def fit_tree(counts: DataFrame) -> SuffixTree:
    """Keep the contexts that pass the share and divergence tests."""
    grams = counts.where("kind = 1").select(
        (F.shiftright("key", 8)).alias("code"), F.col("key").bitwiseAND(255).alias("byte"), "n")
    total = grams.agg(F.sum("n")).first()[0]
    if not total:
        return SuffixTree()
    at_level = grams.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(DEPTH)))).select(
        "level", F.col("code").bitwiseAND(F.expr("shiftleft(1L, 6 * level) - 1")).alias("code"), "byte", "n")
    after = saved(at_level.groupBy("level", "code", "byte").agg(F.sum("n").alias("n")), "contexts")
    sums = after.groupBy("level", "code").agg(F.sum("n").alias("total")).where(F.col("total") >= total * LEAST_SHARE)
    often = saved(after.join(sums, ["level", "code"]), "frequent-contexts")
    shorter = often.select((F.col("level") + 1).alias("level"), F.col("code").alias("suffix"), "byte",
                           (F.col("n") / F.col("total")).alias("expected"))
    gains = (often.withColumn("suffix", F.col("code").bitwiseAND(F.expr("shiftleft(1L, 6 * (level - 1)) - 1")))
             .where("level > 0").join(shorter, ["level", "suffix", "byte"])
             .groupBy("level", "code").agg(F.sum(F.expr("n * log2(n / total / expected)")).alias("gain"))
             .where(F.col("gain") >= GAIN).select("level", "code"))
    kept = (collected(often.join(gains, ["level", "code"], "left_semi").union(often.where("level = 0")))
            .sort_values(["level", "code", "byte"]))
    levels = [np.sort(kept.loc[kept["level"] == k, "code"].unique()) for k in range(DEPTH + 1)]
    chances, rows = np.full((1, 256), 1 / 256), {}
    tables = []
    for (level, code), part in kept.groupby(["level", "code"]):
        shorter_row = next((rows[k, code & ((1 << 6 * k) - 1)] for k in range(level - 1, -1, -1)
                            if (k, code & ((1 << 6 * k) - 1)) in rows), None)
        prior = chances[0] if shorter_row is None else tables[shorter_row]
        seen = np.zeros(256)
        seen[part["byte"]] = part["n"]
        rows[level, code] = len(tables)
        tables.append((seen + len(part) * prior) / (seen.sum() + len(part)))
    return SuffixTree(levels, np.log10(np.array(tables)).astype(np.float32))


def _filter_slot(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys + (keys >> 36) * 0x5BD1E995) & (bits - 1)


def _filter_of(keys: DataFrame, n: int) -> np.ndarray:
    """One bit for each slot that holds one of ``n`` keys, in at most 16 MB."""
    bits = 1 << min(FILTER_BITS, (8 * n).bit_length() + 6) if n else 0
    filled = np.zeros(bits >> 6, dtype=np.int64)
    if n:
        slot = F.expr(f"(key + shiftright(key, 36) * {0x5BD1E995}L) & {bits - 1}L")
        found = collected(keys.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("at"))
                          .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")))
        filled[found["at"]] = found["bits"]
    return filled


def score_texts(docs: DataFrame, counts: DataFrame, tree: SuffixTree) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` per row."""
    known, after = counts.where("kind = 0"), counts.where("kind = 2")
    total, distinct, unseen = _word_totals(counts)
    often = F.col("n") >= max(LEAST_FOLLOWED, total * FREQUENT_SHARE)
    frequent = collected(known.where(often).select("key", "n", "weight"))
    keys, weights = pd.Index(frequent["key"], dtype=np.int64), frequent["weight"].to_numpy(np.float64)
    logs = np.log10(frequent["n"].to_numpy(np.float64) + 1)

    kept = collected(counts.where("kind > 2").select("kind", "key", "weight")).sort_values(["kind", "key"])
    levels = [pd.Index(part, dtype=np.int64) for _, part in kept.groupby("kind")["key"]]
    rests = np.append(0.0, kept["weight"].to_numpy(np.float64))
    n_next, least = after.count(), 0
    if n_next > HELD_NEXT_WORDS:
        least = after.agg(F.percentile_approx("n", 1 - HELD_NEXT_WORDS / n_next)).first()[0]
    held = F.col("n") > least
    next_words = collected(after.where(held).select("key", "weight"))
    next_keys, next_weights = pd.Index(next_words["key"], dtype=np.int64), next_words["weight"].to_numpy(np.float32)
    others = _filter_of(after.where(~held), n_next - len(next_words))
    tables = docs.sparkSession.sparkContext.broadcast((next_keys, next_weights, others))
    del next_words, next_keys, next_weights, others

    def score(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        suffix, row = tree.longest_kept(), TaskContext.get().partitionId() << 40
        next_keys, next_weights, others = tables.value
        for batch in batches:
            if not len(batch):
                continue
            spelt = []
            for text in batch["text"]:
                read = as_bytes(text)
                chances = tree.log_probabilities[suffix[contexts(read)], read[DEPTH:]].astype(np.float64)
                ends = np.flatnonzero((read[DEPTH:] == 32) | (read[DEPTH:] == 10))
                spelt.append(np.add.reduceat(chances, np.append(0, ends[:-1] + 1)))
            tokens, sizes = word_keys(batch["text"])
            starts, text_of = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sizes)), sizes)
            place = keys.get_indexer(tokens)
            rare = np.flatnonzero(place < 0)
            base, scores = np.zeros(len(tokens)), np.zeros(len(tokens))
            base[place >= 0], scores[place >= 0] = logs[place[place >= 0]], weights[place[place >= 0]]
            # Looked up by shuffle: rare words, with their spelling, and rare next words.
            wanted = [(rare, tokens[rare], np.concatenate(spelt)[rare] + np.log10(unseen))]
            for at, number in contexts_before(levels, tokens):
                scores[at] += rests[number]
                pairs = joined(number, tokens[at])
                place = next_keys.get_indexer(pairs)
                scores[at[place >= 0]] += next_weights[place[place >= 0]]
                if len(others):
                    slot = _filter_slot(pairs, len(others) << 6)
                    maybe = (place < 0) & (others[slot >> 6] >> (slot & 63) & 1 == 1)
                    wanted.append((at[maybe], pairs[maybe], np.zeros(maybe.sum())))
            at, key, otherwise = map(np.concatenate, zip(*wanted))
            rows, n = row + np.arange(len(sizes)), np.zeros(len(at), np.int64)
            text = np.append(np.arange(len(sizes)), text_of[at])
            yield pd.DataFrame({
                "row": rows[text], "doc_id": batch["doc_id"].to_numpy()[text], "key": np.append(-1 - rows, key),
                "n_tokens": np.append(sizes, n),
                "n_known": np.append(np.add.reduceat(base > 0, starts, dtype=np.int64), n),
                "base": np.append(np.add.reduceat(base, starts), n),
                "score": np.append(np.add.reduceat(scores, starts), otherwise.astype(np.float32))})
            row += len(sizes)

    # Each text has one row with its sums and one for each key that is looked up.
    scored = keyed_texts(docs).mapInPandas(
        score, "row long, doc_id long, key long, n_tokens long, n_known long, base double, score double")
    looked_up = known.where(~often).union(after.where(~held)).select(
        "key", F.when(F.col("kind") == 0, F.col("n")).otherwise(0).alias("n"), "weight")
    n = F.coalesce("n", F.lit(0))
    either = F.log10(F.pow(F.lit(10.0), "weight") + F.pow(F.lit(10.0), "score"))
    return (scored.join(looked_up, "key", "left").groupBy("row", "doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(n > 0, 1).otherwise(0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.sum(F.col("base") + F.log10(n + 1))
         - F.sum("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
        F.sum(F.when(n.between(1, LEAST_FOLLOWED - 1), either).otherwise(F.coalesce("weight", "score"))).alias("score"))
            .drop("row").withColumn("doc_id", real_id()))
