"""Contexts of whole words, the upper part of the suffix tree.

A context is a sequence of words. A word becomes one if it occurs at least
``LEAST_OCCURRENCES`` times in the training texts. Contexts grow by one word to
the left for as long as that many occurrences are left, the shorter context is
kept and the sequence without its last word was counted too. A context is kept if
its next words diverge from those after the shorter one by at least ``LEAST_GAIN``
bits in total. All three limits are absolute: the larger the corpus, the more and
the longer contexts are kept.

After a context, a next word seen at least ``LEAST_FOLLOWED`` times has its own
count; the rest of the context's occurrences is shared out as the shorter context
does. So the log10 probability of a word is a sum: its share of all words, one
``rest`` for each kept context before it and one ``weight`` for each of them that
has a count for the word.

Contexts have numbers, 0 for the empty one, then level by level in order of their
keys. A key is the number of a sequence's context and ``WORD_BITS`` bits of the
hash of its last word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.shingles import hashes_of, words
from pricetrail.llm.storage import bounded, collected, keyed_texts, saved

LEAST_OCCURRENCES = 1_000
LEAST_FOLLOWED = 8
LEAST_GAIN = 200.0
WORD_BITS = 36
WORD_MASK = (1 << WORD_BITS) - 1
END_WORD = 1
GROUP_CHARACTERS = 1 << 17
GROUP_KEYS = 4 << 20
HELD_COUNTS = 1 << 20


def word_keys(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of the texts, one after the other, and the number per text."""
    keys, sizes, group, held = [], [], [], 0
    for text in texts:
        found = words(text)
        sizes.append(len(found) + 1)
        group += [*found, b"\n"]
        held += len(text)
        if held >= GROUP_CHARACTERS:
            keys.append(hashes_of(group, 1))
            group, held = [], 0
    keys = np.concatenate([*keys, hashes_of(group, 1)]).view(np.int64)
    keys[np.cumsum(sizes, dtype=np.int64) - 1] = END_WORD
    return keys, np.array(sizes, dtype=np.int64)


class Counts:
    """Sums counts per key; hands them over when many keys are held."""

    def __init__(self, kind: int):
        self._kind, self._new, self._size = kind, [], 0
        self._keys, self._n = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, keys: np.ndarray) -> None:
        self._new.append(keys)
        self._size += len(keys)

    def frames(self, last: bool = False) -> Iterator[pd.DataFrame]:
        if self._new and (last or self._size >= GROUP_KEYS):
            keys, n = np.unique(np.concatenate(self._new), return_counts=True)
            both, place = np.unique(np.concatenate([self._keys, keys.astype(np.int64)]), return_inverse=True)
            self._n = np.bincount(place, np.concatenate([self._n, n])).astype(np.int64)
            self._keys, self._new, self._size = both, [], 0
        if len(self._keys) and (last or len(self._keys) >= HELD_COUNTS):
            for at in range(0, len(self._keys), 100_000):
                yield pd.DataFrame({"kind": self._kind, "key": self._keys[at:at + 100_000],
                                    "n": self._n[at:at + 100_000]})
            self._keys, self._n = np.empty(0, np.int64), np.empty(0, np.int64)


def joined(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return (context << WORD_BITS) | (word & WORD_MASK)


def contexts_before(levels: list[pd.Index], tokens: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per level, the places in ``tokens`` that follow a context, and its number.

    ``tokens`` may hold many texts: no context reaches past an end.
    """
    at, number, start = np.arange(len(tokens)), np.zeros(len(tokens), np.int64), 1
    for keys in levels:
        found = keys.get_indexer(joined(number, tokens[at]))
        follows = (found >= 0) & (at + 1 < len(tokens))
        at, number, start = at[follows] + 1, found[follows] + start, start + len(keys)
        yield at, number


def _next_words(docs: DataFrame, levels: list[pd.Index]) -> DataFrame:
    """``key, n`` of the words that often follow the longest contexts."""

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = Counts(0)
        for batch in batches:
            if len(batch):
                tokens, _ = word_keys(batch["text"])
                *_, (at, number) = contexts_before(levels, tokens)
                counts.add(joined(number, tokens[at]))
                yield from counts.frames()
        yield from counts.frames(last=True)

    return (keyed_texts(docs).mapInPandas(count, "kind int, key long, n long")
            .groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_FOLLOWED))


def grow_contexts(docs: DataFrame, shares: DataFrame) -> tuple[list[DataFrame], list[DataFrame]]:
    """Contexts (``key, n, rest``) and next words (``key, n, weight``) per level.

    ``shares`` has the training words: ``key, n, share``. Only contexts pass
    through the driver, at most one per ``LEAST_OCCURRENCES`` words and level.
    """
    spark, levels, start = docs.sparkSession, [], 1
    contexts, next_words = [], []
    likely = (shares.where(F.col("n") >= LEAST_FOLLOWED)
              .groupBy(F.col("key").bitwiseAND(WORD_MASK).alias("shorter")).agg(F.max("share").alias("expected")))
    new = collected(shares.where((F.col("n") >= LEAST_OCCURRENCES) & (F.col("key") != END_WORD))
                    .groupBy(F.col("key").bitwiseAND(WORD_MASK).alias("key")).agg(F.sum("n").alias("n")))
    new["suffix"] = 0
    while len(new):
        new = new.sort_values("key", ignore_index=True)
        levels.append(pd.Index(new["key"], dtype=np.int64))
        new["context"] = np.arange(start, start + len(new))
        known = spark.createDataFrame(pa.table(
            {"context": new["context"], "suffix": new["suffix"], "total": new["n"]}))
        counted = saved(_next_words(docs, levels), "next-words")
        after = saved(counted.withColumn("context", F.shiftright("key", WORD_BITS)).join(bounded(known), "context")
                      .withColumn("shorter", F.shiftleft("suffix", WORD_BITS)
                                  .bitwiseOR(F.col("key").bitwiseAND(WORD_MASK)))
                      .join(likely, "shorter").select("context", "key", "n", "total", "expected"), "expected-words")
        kept = (after.groupBy("context", "total").agg(
            F.sum("n").alias("own"), F.sum(F.expr("n * log2(n / total / expected)")).alias("gain"))
            .where(F.col("gain") >= LEAST_GAIN)
            .select("context", ((F.col("total") - F.col("own") + 1) / (F.col("total") + 1)).alias("rest")))
        rests = collected(kept).set_index("context")["rest"]
        new["rest"] = np.log10(rests.reindex(new["context"]).to_numpy(np.float64))
        contexts.append(spark.createDataFrame(pa.table(
            {"key": new["key"], "n": new["n"], "rest": new["rest"].fillna(0.0)})))
        shared = F.col("rest") * F.col("expected")
        chances = saved(after.join(bounded(kept), "context").select(
            "key", "n", (F.col("n") / (F.col("total") + 1) + shared).alias("chance"), shared.alias("shared")),
            "chances")
        next_words.append(chances.select("key", "n", F.log10(F.col("chance") / F.col("shared")).alias("weight")))
        likely = chances.select(F.col("key").alias("shorter"), F.col("chance").alias("expected"))
        longer = collected(counted.where(
            (F.col("n") >= LEAST_OCCURRENCES) & (F.col("key").bitwiseAND(WORD_MASK) != END_WORD)))
        keys = longer["key"].to_numpy(np.int64)
        suffix = levels[-1].get_indexer(joined(new["suffix"].to_numpy(np.int64)[(keys >> WORD_BITS) - start], keys))
        grows = (suffix >= 0) & new["rest"].notna().to_numpy()[suffix]
        new = longer[grows].assign(suffix=suffix[grows] + start)
        start += len(levels[-1])
    return contexts, next_words
