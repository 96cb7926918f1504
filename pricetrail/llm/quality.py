"""Quality of documents by a factorisation machine.

A text's features are its distinct words, hashed, and statistics of its
structure (length, kinds of characters, word lengths, repeated words and lines),
each in one of 16 steps. The machine learns a weight and a short vector for each
feature; the vectors' products weigh every pair of features. The sum over all
pairs equals half the difference between the squared sum and the sum of squares
of the vectors, so a text is scored in time linear in its features.

Training takes at most ``rows`` labelled documents, chosen by a hash of their
id, so the model and what reaches the driver stay bounded; every document is
scored on its whole text. Labels that are null are ignored. Without labels every
score is 0.5. Null texts count as empty and get a score like any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.llm.shingles import shingle_set, words
from pricetrail.llm.storage import in_small_batches, keyed_texts, real_id

TRAINING_ROWS = 8_000
WORD_BUCKETS = 1 << 14
STEPS = 16
FACTORS = 8

# Kinds of bytes: 0 other, 1 lower case, 2 upper case, 3 digit, 4 white space,
# 5 sentence marks, 6 other ASCII marks, 7 bytes of other characters.
_KINDS = np.zeros(256, dtype=np.uint8)
for _kind, _bytes in ((1, range(97, 123)), (2, range(65, 91)), (3, range(48, 58)),
                      (4, b" \t\n\r\x0b\x0c"), (5, b".,;:'\"()-"),
                      (6, b"!#$%&*+/<=>?@[\\]^_`{|}~"), (7, range(128, 256))):
    _KINDS[list(_bytes)] = _kind


def structure(text: str) -> np.ndarray:
    """Statistics between 0 and 1 of a text's structure."""
    raw = text.encode("utf-8")
    kinds = np.bincount(_KINDS[np.frombuffer(raw, dtype=np.uint8)], minlength=8)
    visible = max(1, len(raw) - kinds[4])
    found = words(text)
    n = max(1, len(found))
    lines = [line for line in text.split("\n") if line.strip()]
    sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
    repeated = sum(a == b for a, b in zip(found, found[1:]))
    return np.array([
        np.log1p(len(raw)) / 16, np.log1p(n) / 14, kinds[2] / visible, kinds[3] / visible,
        kinds[5] / visible, 4 * kinds[6] / visible, kinds[7] / visible,
        min(1, sizes.mean() / 16) if len(found) else 0, min(1, sizes.std() / 10) if len(found) else 0,
        len(set(found)) / n, len(set(lines)) / max(1, len(lines)), repeated / n,
        min(1, len(lines) / n * 4)])


def features(text: str) -> np.ndarray:
    """Feature numbers: the structure's steps first, then the hashed words."""
    stats = structure(text)
    steps = np.minimum(STEPS - 1, np.sqrt(stats) * STEPS).astype(np.int64)
    hashed = (shingle_set(text, 1) % np.uint64(WORD_BUCKETS)).astype(np.int64)
    return np.concatenate([np.arange(len(stats)) * STEPS + steps,
                           len(stats) * STEPS + np.unique(hashed)]).astype(np.int32)


N_STATS = 13
N_FEATURES = N_STATS * STEPS + WORD_BUCKETS


def _values(numbers: np.ndarray) -> np.ndarray:
    """1 for each statistic; the words share a length of 1."""
    words_held = max(1, len(numbers) - N_STATS)
    return np.where(numbers < N_STATS * STEPS, 1.0, words_held ** -0.5)


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margins(self, numbers: np.ndarray, values: np.ndarray, starts: np.ndarray):
        """Margins of rows whose features start at ``starts``, and their vector sums."""
        scaled = self.vectors[numbers] * values[:, None]
        sums = np.add.reduceat(scaled, starts)
        squares = np.add.reduceat(scaled ** 2, starts)
        linear = np.add.reduceat(self.weights[numbers] * values, starts)
        return self.bias + linear + (sums ** 2 - squares).sum(axis=1) / 2, sums, scaled

    def score(self, text: str) -> float:
        numbers = features(text)
        margin = self.margins(numbers, _values(numbers), np.zeros(1, dtype=np.int64))[0][0]
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def train(rows: list[np.ndarray], labels: np.ndarray, epochs: int = 15, rate: float = 0.1,
          batch: int = 128, seed: int = 7) -> FactorisationMachine:
    """Fit by AdaGrad on the logistic loss."""
    rng = np.random.default_rng(seed)
    model = FactorisationMachine(0.0, np.zeros(N_FEATURES),
                                 rng.normal(0, 0.01, (N_FEATURES, FACTORS)))
    if not len(rows):
        model.vectors[:] = 0
        return model
    seen = np.full((N_FEATURES, FACTORS + 1), 1e-6)
    values = [_values(r) for r in rows]
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), batch):
            part = order[at:at + batch]
            sizes = np.array([len(rows[i]) for i in part])
            starts = np.cumsum(sizes) - sizes
            numbers = np.concatenate([rows[i] for i in part])
            x = np.concatenate([values[i] for i in part])
            margin, sums, scaled = model.margins(numbers, x, starts)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[part]) / len(part)
            pull = np.repeat(error, sizes) * x
            slopes = np.column_stack([pull, pull[:, None] * (np.repeat(sums, sizes, axis=0) - scaled)])
            touched, place = np.unique(numbers, return_inverse=True)
            step = np.column_stack([np.bincount(place, slopes[:, k]) for k in range(FACTORS + 1)])
            seen[touched] += step ** 2
            step *= rate / np.sqrt(seen[touched])
            model.weights[touched] -= step[:, 0]
            model.vectors[touched] -= step[:, 1:]
            model.bias -= rate * error.sum()
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Learn ``labels`` (``doc_id``, ``quality`` 0 or 1) from the documents' texts."""

    def extract(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"],
                                "numbers": [features(t).tobytes() for t in batch["text"]]})

    chosen = (labels.where("doc_id is not null and quality is not null")
              .select(F.col("doc_id").cast("long"), F.col("quality").cast("int"))
              .orderBy(F.xxhash64("doc_id"), "quality").limit(rows))
    found = (keyed_texts(docs).join(F.broadcast(chosen), "doc_id")
             .mapInPandas(extract, "doc_id long, quality int, numbers binary")
             .toPandas().sort_values(["doc_id", "quality", "numbers"]))
    return train([np.frombuffer(n, dtype=np.int32) for n in found["numbers"]],
                 found["quality"].to_numpy(dtype=float))


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``doc_id, score`` for every document; 1 is best."""

    def score(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "score": [model.score(t) for t in batch["text"]]})

    return keyed_texts(docs).mapInPandas(score, "doc_id long, score double").withColumn(
        "doc_id", real_id())


def of_good_quality(docs: DataFrame, model: FactorisationMachine, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score at least ``least``, unchanged."""

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            yield batch.filter(pa.array([model.score(t or "") >= least for t in texts], pa.bool_()))

    in_small_batches(docs.sparkSession)
    return docs.mapInArrow(keep, docs.schema)
