"""Scores from word contexts against a plain tree in dictionaries."""

import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricetrail.llm import suffix_tree, word_contexts
from pricetrail.llm.suffix_tree import corpus_counts, fit_tree, score_texts

LEAST, FOLLOWED, GAIN = 20, 3, 5.0


def plain_scores(texts):
    """Log10 probability of each training text, and the kept contexts."""
    tokens = [[*text.split(), None] for text in texts]
    runs = Counter(tuple(t[i:j]) for t in tokens for i in range(len(t)) for j in range(i + 1, len(t) + 1))
    words = {run[0]: n for run, n in runs.items() if len(run) == 1}
    total = sum(words.values())
    new = (sum(n == 1 for n in words.values()) + 1) / (total + 2)
    chance = {(): {word: (1 - new) * n / total for word, n in words.items()}}
    rest, level = {(): 0.0}, [(word,) for word, n in words.items() if n >= LEAST and word]
    while level:
        counted = {c: {r[-1]: n for r, n in runs.items() if r[:-1] == c and n >= FOLLOWED} for c in level}
        kept = set()
        for context, after in counted.items():
            n, shorter = runs[context], chance[context[1:]]
            if sum(k * np.log2(k / n / shorter[w]) for w, k in after.items()) >= GAIN:
                kept.add(context)
                rest[context] = (n - sum(after.values()) + 1) / (n + 1)
                chance[context] = {w: k / (n + 1) + rest[context] * shorter[w] for w, k in after.items()}
        level = [(*c, w) for c, after in counted.items() for w, n in after.items()
                 if n >= LEAST and w and (*c[1:], w) in kept]

    def probability(context, word):
        while context not in chance:
            context = context[1:]
        found = chance[context].get(word)
        return found if found is not None else rest[context] * probability(context[1:], word)

    return [sum(np.log10(probability(tuple(t[:i]), t[i])) for i in range(len(t))) for t in tokens], chance


@pytest.mark.parametrize("held", [1_000_000, 10])
def test_scores_come_from_the_longest_kept_contexts(spark, monkeypatch, held):
    monkeypatch.setattr(word_contexts, "LEAST_OCCURRENCES", LEAST)
    monkeypatch.setattr(word_contexts, "LEAST_FOLLOWED", FOLLOWED)
    monkeypatch.setattr(word_contexts, "LEAST_GAIN", GAIN)
    monkeypatch.setattr(suffix_tree, "HELD_NEXT_WORDS", held)
    random = np.random.default_rng(5)
    texts = []
    for _ in range(150):  # the third word back decides what follows "b c"
        text = list(random.choice(list("abcdefgh"), 12))
        for first, last in (("x", "left"), ("y", "right")):
            text += [first, "b", "c", last] * int(random.integers(0, 3))
        texts.append(" ".join(text))
    want, contexts = plain_scores(texts)
    assert max(map(len, contexts)) >= 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    counts = corpus_counts(docs)
    rows = score_texts(docs, counts, fit_tree(counts)).orderBy("doc_id").collect()
    assert [r.score for r in rows] == pytest.approx(want, abs=1e-3)
    swapped = spark.createDataFrame([(0, "x b c left"), (1, "x b c right")], "doc_id long, text string")
    right, wrong = score_texts(swapped, counts, fit_tree(counts)).orderBy("doc_id").collect()
    assert right.base_score > wrong.base_score - 1 and right.score > wrong.score + 1


def test_the_filter_of_many_keys_stays_small_on_the_driver(spark):
    enabled = "spark.sql.execution.arrow.pyspark.enabled"
    before = spark.conf.get(enabled)
    spark.conf.set(enabled, "false")
    tracemalloc.start()
    try:
        filled = suffix_tree._filter_of(spark.range(200_000).select((F.col("id") * 64).alias("key")), 200_000)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
        spark.conf.set(enabled, before)
    keys = np.arange(200_000) * 64
    slots = suffix_tree._filter_slot(keys, len(filled) << 6)
    assert (filled[slots >> 6] >> (slots & 63) & 1 == 1).all()
    assert peak < filled.nbytes + 40 * len(keys)
