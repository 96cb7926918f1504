"""Near-duplicate documents by MinHash bands, odd sketches and full sets.

Two documents are linked if the intersection of their word-shingle sets is at
least ``percent`` of the union. The steps:

1. Each text gives its set's digest, the keys of bands of MinHash samples (24 of
   4 for 80 %, more for less) and an odd sketch of 512 samples. Documents with equal sets form a class and
   go on as one row, so copies cost nothing further, however many there are.
2. Classes that share a band key are candidates. Sets ``percent`` alike share
   none with a probability of 3 in a million.
3. Each class is compared with the first class of each of its bands. This
   connects most of a large group of near copies without forming its pairs.
4. Classes that share a band with another component are then paired by rare
   shingles (below), and only pairs of different components are compared.

Every comparison first looks at the odd sketches, inside the join, and only
pairs that pass are confirmed on the full sets of their texts. The sketch lets a
pair at the threshold fail with a probability below 1 in 1,000.

Boilerplate can fill most of many texts, so that they share bands but are no near
duplicates. Comparing them all would take the square of their number. If a set of
n shingles has a partner that is ``percent`` alike, both have one of their rarest
shingles in common, those beyond the most frequent ``percent`` of each set less
one. These hold no boilerplate unless it makes up ``percent`` of the text.

Null and empty texts, and those without words, are linked with nothing. Rows
that share a ``doc_id`` are treated as one document with all their links.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.llm import sketches
from pricetrail.llm.components import connected_components
from pricetrail.llm.shingles import shingle_set, similar
from pricetrail.llm.storage import bounded, keyed_texts, real_id, saved

SIGNATURES = "doc_id long, n_shingles long, digest binary, bands array<long>, sketch array<long>"
SETS_KEPT = 500
SETS_AT_ONCE = 50


def signatures(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Set size, set digest, band keys and odd sketch of every text."""
    bands, rows_each = sketches.bands_for(percent)

    def sign(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"]):
                found = shingle_set(text, size)
                if not len(found):
                    rows.append((doc_id, 0, None, None, None))
                    continue
                least = sketches.samples(found)
                rows.append((doc_id, len(found), xxhash.xxh3_128_digest(found.tobytes()),
                             sketches.band_keys(least, bands, rows_each), sketches.odd_sketch(least)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "digest", "bands", "sketch"])

    return keyed_texts(docs).mapInPandas(sign, SIGNATURES)


def _may_be_similar(percent: int) -> Column:
    """Whether the set sizes and odd sketches of ``x`` and ``y`` allow a link."""
    differing = sum((F.bit_count(F.col("x.sketch")[i].bitwiseXOR(F.col("y.sketch")[i]))
                     for i in range(sketches.SKETCH_BITS // 64)), F.lit(0))
    n, m = F.col("x.n_shingles"), F.col("y.n_shingles")
    return ((100 * F.least(n, m) >= percent * F.greatest(n, m))
            & (differing <= sketches.most_differing_bits(percent / 100)))


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are similar enough."""

    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = lru_cache(SETS_KEPT)(lambda text: shingle_set(text, size))
        for batch in batches:
            linked = [similar(held(x), held(y), percent)
                      for x, y in zip(batch["text_a"], batch["text_b"])]
            yield batch.loc[np.array(linked, dtype=bool), ["a", "b"]]

    pairs = saved(pairs, "candidate-pairs")
    ids = saved(pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct(),
                "candidate-ids")
    texts = saved(keyed_texts(docs).join(bounded(ids), "doc_id", "left_semi"), "candidate-texts")
    return (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .mapInPandas(compare, "a long, b long"))


def _rare_pairs(docs: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of different components that have a rare shingle in common.

    ``classes`` gives ids and their components. All pairs that are ``percent``
    alike are among the result. A set's shingles are ordered from the rarest to
    the most frequent, which is the same order for all sets.
    """

    def spread(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, len(batch), SETS_AT_ONCE):
                part = batch.iloc[at:at + SETS_AT_ONCE]
                found = [shingle_set(text, size) for text in part["text"]]
                sizes = [len(each) for each in found]
                yield pd.DataFrame({"row": np.repeat(row + np.arange(len(part)), sizes),
                                    "id": np.repeat(part["doc_id"].to_numpy(), sizes), "n": np.repeat(sizes, sizes),
                                    "shingle": np.concatenate(found).view(np.int64)})
                row += len(part)

    texts = keyed_texts(docs).join(bounded(classes.select(F.col("id").alias("doc_id"))), "doc_id", "left_semi")
    sets = saved(texts.mapInPandas(spread, "row long, id long, n long, shingle long"), "open-shingles")
    # A shingle of one set pairs nothing; it only counts as one of its rarest.
    often = sets.groupBy("shingle").agg(F.count(F.lit(1)).alias("often")).where("often > 1")
    of_set = Window.partitionBy("row")
    least = F.ceil(F.lit(percent) * F.col("n") / 100)
    rare = (sets.join(often, "shingle").select(
        "id", "n", "shingle", F.count(F.lit(1)).over(of_set).alias("common"),
        F.row_number().over(of_set.orderBy("often", "shingle")).alias("place"))
        .where(F.col("place") <= F.col("common") - least + 1)
        .select("shingle", "id", "n", (F.col("common") - F.col("place") + 1).alias("left"))
        .join(classes, "id"))
    mixed = (rare.groupBy("shingle").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
             .where("lo < hi").select("shingle"))
    rare = saved(rare.join(mixed, "shingle", "left_semi"), "rare-shingles")

    def possible(n: Column, left: Column, least_m: Column, most_m: Column, most_left: Column) -> Column:
        """Whether a set may be alike to one with these bounds on its size and on what is left."""
        return ((100 * n >= percent * least_m) & (100 * most_m >= percent * n)
                & ((100 + percent) * F.least(left, most_left) >= percent * (n + least_m)))

    # Members meet the other components first, so that those of one never meet.
    others = rare.groupBy("shingle", F.col("component").alias("other")).agg(
        F.min("n").alias("least_m"), F.max("n").alias("most_m"), F.max("left").alias("most_left")).alias("o")
    x, y = rare.alias("x"), rare.alias("y")
    n, left = F.col("x.n"), F.col("x.left")
    met = x.join(others, (F.col("x.shingle") == F.col("o.shingle")) & (F.col("component") < F.col("other"))
                 & possible(n, left, F.col("least_m"), F.col("most_m"), F.col("most_left"))).select("x.*", "other")
    return (met.alias("x").join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.other") == F.col("y.component"))
                                & possible(n, left, F.col("y.n"), F.col("y.n"), F.col("y.left")))
            .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    ``component_id`` is the least ``doc_id`` that links reach, the document's own
    included; the document that bears it is the one to keep.
    """
    signed = saved(signatures(docs, size, percent), "signatures")
    classes = saved(signed.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"),
        F.first("bands").alias("bands"), F.first("sketch").alias("sketch")), "classes")
    marks = classes.select("id", "n_shingles", "sketch")

    keys = classes.select("id", F.explode("bands").alias("key"))
    firsts = (keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last"))
              .where("first < last").drop("last"))
    shared = saved(keys.join(saved(firsts, "band-firsts"), "key"), "shared-bands")

    stars = shared.where("id > first").select(F.col("first").alias("a"), F.col("id").alias("b"))
    pairs = (stars.distinct().join(marks.alias("x"), F.col("a") == F.col("x.id"))
             .join(marks.alias("y"), F.col("b") == F.col("y.id"))
             .where(_may_be_similar(percent)).select("a", "b"))
    links = saved(_confirmed(pairs, docs, size, percent), "links")

    placed = (shared.join(connected_components(links), F.col("id") == F.col("node"), "left")
              .select("key", "id", F.coalesce("component", "id").alias("component")))
    apart = (placed.groupBy("key").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
             .where("lo < hi").select("key"))
    open_ids = saved(placed.join(apart, "key", "left_semi").select("id", "component").distinct(), "open-classes")
    pairs = (_rare_pairs(docs, open_ids, size, percent).join(marks.alias("x"), F.col("a") == F.col("x.id"))
             .join(marks.alias("y"), F.col("b") == F.col("y.id"))
             .where(_may_be_similar(percent)).select("a", "b").distinct())
    more = _confirmed(pairs, docs, size, percent)
    groups = connected_components(saved(links.union(more), "all-links"))

    return (signed.select("doc_id", "n_shingles", "digest")
            .join(classes.select("digest", "id"), "digest", "left")
            .join(groups, F.col("id") == F.col("node"), "left")
            .select("doc_id", "n_shingles",
                    F.coalesce("component", "id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id"))
            .select(real_id(), "n_shingles", real_id("component_id"), "kept"))


def without_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that stay when one document of each group is kept.

    Of rows with the same ``doc_id`` and text, one stays.
    """
    found = saved(near_duplicates(docs, size, percent), "groups")
    dropped = saved(found.where(~F.col("kept")).select("doc_id"), "dropped-copies")
    repeated = saved(found.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    kept = docs.join(bounded(dropped), "doc_id", "left_anti").alias("kept")
    same = F.col("kept.doc_id").eqNullSafe(F.col("repeated.doc_id"))
    again = bounded(repeated).alias("repeated")
    return (kept.join(again, same, "left_anti").select(docs.columns).unionByName(
        kept.join(again, same, "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])))
