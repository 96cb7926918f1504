"""Token totals by source, language and tokenizer, kept up to date by deltas.

A batch lists changed documents: rows with ``change`` 1 add a document's count
and rows with -1 take an old count back, so a revision is one of each. A commit
stores the batch's sums, not its documents, and then a row that names them as
the batch's valid attempt. Committing a batch again replaces it, and an attempt
that failed half-way never counts. Totals are sums over the valid attempts.

Null sources, languages and counts are allowed: nulls group together, and a null
count counts as 0. An empty batch is valid and changes nothing.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.llm.storage import in_small_batches
from pricetrail.llm.tokenization import text_encoder

KEYS = ["source", "lang", "tokenizer"]
SUMS = "source string, lang string, tokenizer string, n_documents long, n_tokens long, attempt string"
COMMITS = "batch string, attempt string, at long"


def token_counts(docs: DataFrame, name: str, path: str, cut: str) -> DataFrame:
    """``source, lang, tokenizer, n_tokens`` of every document's whole text."""
    in_small_batches(docs.sparkSession)

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = text_encoder(path, cut)
        for batch in batches:
            yield pd.DataFrame({"source": batch["source"], "lang": batch["lang"], "tokenizer": name,
                                "n_tokens": [len(ids) // 4 for ids in encoder.encode(batch["text"])]})

    return docs.select(F.col("source").cast("string"), F.col("lang").cast("string"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).mapInPandas(
        count, "source string, lang string, tokenizer string, n_tokens long")


class TokenTotals:
    """The totals stored under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._sums, self._commits = spark, f"{folder}/sums", f"{folder}/commits"

    def commit(self, batch: str, changes: DataFrame) -> None:
        """Store the changes as the valid content of ``batch``."""
        attempt = uuid.uuid4().hex
        (changes.groupBy(*KEYS).agg(
            F.sum(F.col("change").cast("long")).alias("n_documents"),
            F.coalesce(F.sum(F.col("change") * F.col("n_tokens")), F.lit(0)).cast("long").alias("n_tokens"))
         .withColumn("attempt", F.lit(attempt)).write.mode("append").parquet(self._sums))
        self._spark.createDataFrame([(batch, attempt, time.time_ns())], COMMITS).coalesce(1).write.mode(
            "append").parquet(self._commits)

    def totals(self) -> DataFrame:
        """``source, lang, tokenizer, n_documents, n_tokens`` of what remains."""
        valid = (self._spark.read.schema(COMMITS).parquet(self._commits)
                 .groupBy("batch").agg(F.max_by("attempt", "at").alias("attempt")))
        return (self._spark.read.schema(SUMS).parquet(self._sums).join(valid, "attempt", "left_semi")
                .groupBy(*KEYS).agg(F.sum("n_documents").alias("n_documents"), F.sum("n_tokens").alias("n_tokens"))
                .where("n_documents <> 0 or n_tokens <> 0"))
