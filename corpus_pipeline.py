"""A corpus pipeline: from raw documents to packed training sequences.

``run`` keeps documents of good quality, keeps one of each group of near
duplicates, masks personal data and packs the rest into sequences of 1024 ids.
Every stage is written to the shared folder before the next one reads it, so a
later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetrail.llm.near_duplicates import without_near_duplicates
from pricetrail.llm.packing import pack_documents
from pricetrail.llm.personal_data import fit_spans, without_personal_data
from pricetrail.llm.quality import fit_quality, of_good_quality
from pricetrail.llm.queries import tokenizer_file
from pricetrail.llm.storage import documents, saved


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model, fitted on all labels, rejects."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return of_good_quality(docs, fit_quality(docs, labels))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its runs of five words."""
    return without_near_duplicates(docs, size=5, percent=80)


def masked_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by the names of its kinds."""
    return without_personal_data(docs, fit_spans(docs))


def packed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts and pack them into sequences, one row per piece."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), "spaces", end_id=0)


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("personal_data", masked_documents),
    ("packing", packed_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name)
    return docs
