"""Near-duplicate embeddings by quantised tile products.

Vectors are compared only within their label. Equal vectors form a class and go
on as one, however many there are. The classes of a label are dealt into tiles of
about 2,048, and one task compares one pair of tiles:

* each unit vector x is stored as 8-bit steps q and a scale s, with the exact
  length e of the error x - s q. Products of the steps are whole numbers that
  32-bit floats hold exactly up to 1,040 dimensions, and 64-bit floats beyond, so
  |<x, y> - s t <q, r>| <= e |t r| + f bounds the error of each product;
* pairs whose bound lies above or below the threshold are decided; only the
  rest are computed again in double precision, a few megabytes at a time.

Vectors are first divided by a power of two near their largest component. That
changes no cosine and keeps the lengths of very large and very small ones finite.

A task returns, per vector, the number of its links and the least vector that
they reach within the two tiles, never the pairs themselves. The number of tile
pairs grows with the square of a label's distinct vectors.

Null, empty and zero vectors, vectors with null or non-finite values, vectors of
different lengths and rows without a label link with nothing. Rows that repeat a
``vec_id`` count as vectors of their own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.components import connected_components
from pricetrail.llm.storage import saved

TILE = 2048
BLOCK = 512
ROUNDING = 1e-12
PAIR_BYTES = 8 << 20


def _scaled(vectors: np.ndarray) -> np.ndarray:
    """Each vector divided by the power of two that brings its largest component to 0.5 to 1."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])


def _quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Steps, scales, error lengths and lengths of the quantised vectors."""
    scale = np.abs(unit).max(axis=1) / 127
    steps = np.rint(unit / scale[:, None])
    near = steps * scale[:, None]
    return (steps.astype(np.int8), scale, np.linalg.norm(unit - near, axis=1),
            np.linalg.norm(near, axis=1))


def linked_pairs(vectors: np.ndarray, rows: np.ndarray, cols: np.ndarray, threshold: float):
    """Yield index arrays of the pairs (row, col) with a cosine of at least ``threshold``."""
    vectors = _scaled(vectors)
    lengths = np.linalg.norm(vectors, axis=1)
    steps, scale, error, length = _quantised(vectors / lengths[:, None])
    exact = np.float32 if vectors.shape[1] * 127 ** 2 <= 1 << 24 else np.float64
    at_once = max(1, PAIR_BYTES // (8 * vectors.shape[1]))
    right = steps[cols].astype(exact).T
    for at in range(0, len(rows), BLOCK):
        part = rows[at:at + BLOCK]
        near = (steps[part].astype(exact) @ right) * scale[part][:, None] * scale[cols]
        bound = error[part][:, None] * length[cols] + error[cols] + ROUNDING
        sure = near - bound >= threshold
        a, b = np.nonzero(~sure & (near + bound >= threshold))
        for k in range(0, len(a), at_once):
            row, col = a[k:k + at_once], b[k:k + at_once]
            i, j = part[row], cols[col]
            cosine = np.einsum("nd,nd->n", vectors[i], vectors[j]) / (lengths[i] * lengths[j])
            sure[row, col] = cosine >= threshold
        a, b = np.nonzero(sure)
        yield part[a], cols[b]


def _least_reached(n: int, links: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    a, b = (np.concatenate(x) for x in zip(*links))
    least = np.arange(n)
    while True:
        before = least.copy()
        np.minimum.at(least, a, least[b])
        np.minimum.at(least, b, least[a])
        least = least[least]
        if (least == before).all():
            return least


def _compare_tiles(frame: pd.DataFrame, threshold: float) -> pd.DataFrame:
    frame = frame.sort_values("id", ignore_index=True)
    vectors = np.stack(frame["embedding"].to_numpy()).astype(np.float64)
    copies, ids, n = frame["copies"].to_numpy(), frame["id"].to_numpy(), len(frame)
    first, second = frame["first"].iloc[0], frame["second"].iloc[0]
    rows = np.flatnonzero(frame["tile"] == first)
    cols = np.flatnonzero(frame["tile"] == second)
    counts, tree = np.zeros(n, dtype=np.int64), (np.arange(n), np.arange(n))
    for a, b in linked_pairs(vectors, rows, cols, threshold) if len(rows) and len(cols) else ():
        if first == second:
            a, b = a[a < b], b[a < b]
        counts += np.bincount(a, copies[b], n).astype(np.int64)
        counts += np.bincount(b, copies[a], n).astype(np.int64)
        tree = (np.arange(n), _least_reached(n, [tree, (a, b)]))
    kept = counts > 0
    return pd.DataFrame({"a": ids[kept], "b": ids[tree[1]][kept], "links": counts[kept]})


def embedding_duplicates(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Takes ``vec_id``, ``embedding`` and ``label``. ``n_links`` counts the other
    vectors linked directly; ``component_id`` is the least ``vec_id`` reached.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), "label")
    sound = (F.col("label").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                                                   & (F.abs(x) < float("inf")))
             & F.exists("embedding", lambda x: x != 0))
    usable = rows.where(sound & F.col("vec_id").isNotNull()).withColumn("size", F.size("embedding"))
    classes = saved(usable.groupBy("label", "size", "embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vector-classes")
    tiles = classes.groupBy("label", "size").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    dealt = (classes.join(tiles, ["label", "size"])
             .withColumn("tile", F.pmod(F.xxhash64("id"), "tiles"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .withColumn("first", F.least("tile", "other")).withColumn("second", F.greatest("tile", "other")))
    found = saved(dealt.groupBy("label", "size", "first", "second").applyInPandas(
        lambda frame: _compare_tiles(frame, threshold), "a long, b long, links long"), "vector-links")
    links = found.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "id")
    members = (usable.join(classes, ["label", "size", "embedding"]).select("vec_id", "id", "copies")
               .join(links, "id", "left")
               .join(connected_components(found), F.col("id") == F.col("node"), "left")
               .select("vec_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    others = rows.where(~F.coalesce(sound & F.col("vec_id").isNotNull(), F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return members.union(others).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
