"""The operators applied to the whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.llm.best_fit import pack_best_fit
from pricetrail.llm.centroid_clusters import cluster_vectors
from pricetrail.llm.embedding_duplicates import embedding_duplicates
from pricetrail.llm.near_duplicates import near_duplicates
from pricetrail.llm.packing import pack_documents
from pricetrail.llm.personal_data import (KINDS, all_spans, as_text, count_of, fit_spans,
                                          strict_spans)
from pricetrail.llm.pieces import decode_pieces, encode_pieces
from pricetrail.llm.quality import fit_quality, score_quality
from pricetrail.llm.storage import documents
from pricetrail.llm.suffix_tree import corpus_counts, fit_tree, score_texts
from pricetrail.llm.token_files import read_token_files, write_token_files
from pricetrail.session import fresh_dir


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back and digest the ids."""
    target = fresh_dir(spark, "token-files")
    write_token_files(documents(spark, folder), target, tokenizer_file("word_bpe_49k.json"),
                      "words", end_id=2)
    return read_token_files(spark, target).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1024 ids, one row per piece."""
    return pack_documents(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"),
                          "spaces", end_id=0).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")


def best_fit_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into few sequences of 2048 ids, one row per piece."""
    return pack_best_fit(documents(spark, folder), tokenizer_file("word_bpe_49k.json"), "words", end_id=0).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents that share 80 % of their runs of four words."""
    return near_duplicates(documents(spark, folder), size=4, percent=80)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents; a third of the ids, by hash, stays out of training."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate personal data in all documents."""
    docs = documents(spark, folder)
    model = fit_spans(docs)
    strict, spans = F.col("strict"), F.col("all")
    count = [count_of(strict, k).alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("strict", strict_spans(F.col("text")))
            .withColumn("all", all_spans(F.col("text"), strict, model))
            .select("doc_id", *count, F.sha2(as_text(strict), 256).alias("base_sha256"),
                    as_text(spans).alias("spans")))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all embeddings of a label whose cosine is at least 0.93."""
    return embedding_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet"), threshold=0.93)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster all embeddings of 64 components around 40 centroids."""
    return cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents; a seventh of the ids, by hash, stays out of training."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    counts = corpus_counts(docs.where(~held_out))
    return score_texts(docs, counts, fit_tree(counts)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def piece_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents as pieces, decode them and compare with the text."""
    docs, model = documents(spark, folder), tokenizer_file("piece_bpe_32k.model")
    decoded = decode_pieces(encode_pieces(docs, model), model)
    return decoded.select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_pieces"), F.crc32("ids").alias("ids_crc32"),
        F.length("text").cast("long").alias("n_chars"), F.sha2("text", 256).alias("decoded_sha256"))
