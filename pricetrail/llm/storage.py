"""Small helpers the operators share for files and intermediate tables."""

from __future__ import annotations

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.session import ensure_checkpoint_dir, fresh_dir, in_small_batches


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``folder``, and the folder's path in it."""
    return fs.FileSystem.from_uri(folder)


def saved(df: DataFrame, label: str, **options: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then start from files that outlive any executor, and Spark
    knows the table's real size when it plans joins.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path, **options)
    return spark.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` as a reliable checkpoint in the shared folder."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def collected(df: DataFrame) -> pd.DataFrame:
    """``df`` in the driver's memory, as columns.

    ``toPandas`` makes an object of every row in sessions that do not enable Arrow:
    millions of numbers then take hundreds of MB.
    """
    return df.toArrow().to_pandas()


BROADCAST_ROWS = 1_000_000


def bounded(ids: DataFrame) -> DataFrame:
    """A saved table of ids, marked for broadcast if it is small enough.

    At most ``BROADCAST_ROWS`` rows of one or two integers are broadcast (tens of
    MB); beyond that Spark shuffles both sides of the join as usual.
    """
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


NO_ID = -(1 << 63)


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` and ``text``: null texts become empty, null ids ``NO_ID``.

    Integer columns without nulls keep all 64 bits in pandas.
    """
    in_small_batches(docs.sparkSession)
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def real_id(name: str = "doc_id") -> Column:
    """An id column with ``NO_ID`` turned back into null."""
    return F.when(F.col(name) != NO_ID, F.col(name)).alias(name)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")
