"""The listing store: catalogue, price log and rejects as Parquet tables.

Layout under ``root``::

    listings/attempt=A/     price_history/attempt=A/     latest/attempt=A/
    rejects/attempt=A/      runs/attempt=A/              base_latest/A/

A store may start from a base snapshot (for instance the catalogue and log
left by earlier runs), passed as DataFrames. Each commit writes its batches
into folders of its own attempt and, last, the run rows that name it.
Readers see, for every batch, only the rows of the attempt that its newest
run row names. A batch done again therefore replaces all its rows, also in
tables where it has none any more, and a half-written attempt is never
seen. A table that was never written reads as empty.

Many small runs leave many small files. ``compact`` writes their rows again as
one attempt and then names it in their run rows, so a reader sees either the old
files or the new ones.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetrail import schemas
from pricetrail.operators.prices import latest_rows
from pricetrail.session import ensure_checkpoint_dir


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder, if it exists."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def _finished(spark: SparkSession, folder: str) -> str | None:
    """A completely written table among those directly under ``folder``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    marks = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return str(marks[0].getPath().getParent().toString()) if marks else None


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType(), True),
                                             T.StructField("attempt", T.StringType(), True)])


class ListingStore:
    """Catalogue, price log, rejects and run records under one root."""

    def __init__(self, spark: SparkSession, root: str,
                 base_listings: DataFrame | None = None,
                 base_prices: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = {"listings": base_listings, "price_history": base_prices}
        self._written: set[str] = set()

    def _path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _attempt_path(self, name: str, attempt: str) -> str:
        return f"{self._path(name)}/attempt={attempt}"

    def _raw(self, name: str, schema: T.StructType, attempts: list[str]) -> DataFrame:
        """All rows that the given attempts wrote to a table."""
        full = _with_batch(schema)
        paths = [path for path in (self._attempt_path(name, a) for a in attempts)
                 if path_exists(self.spark, path)]
        if not paths:
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).option("basePath", self._path(name)).parquet(*paths)

    def runs(self) -> DataFrame:
        """Run records of committed batches."""
        return self._runs().select(*schemas.RUNS.fieldNames())

    def _runs(self) -> DataFrame:
        """The newest run row of every batch, with the attempt it names."""
        stored = T.StructType([*schemas.RUNS.fields,
                               T.StructField("committed_at", T.LongType(), True),
                               T.StructField("own_attempt", T.StringType(), True),
                               T.StructField("attempt", T.StringType(), True)])
        path = self._path("runs")
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], stored)
        newest = F.max_by(F.struct(*stored.fieldNames()), "committed_at").alias("run")
        return (self.spark.read.schema(stored).parquet(path)
                .groupBy("batch_id").agg(newest).select("run.*")
                .withColumn("attempt", F.coalesce("own_attempt", "attempt")).drop("own_attempt"))

    def table(self, name: str, before_batch: int | None = None,
              include_base: bool = True, from_batch: int | None = None) -> DataFrame:
        """A stored table: base rows plus rows of committed batches
        (only batches below ``before_batch`` / from ``from_batch`` when
        given)."""
        schema = schemas.STORE_TABLES[name]
        rows = self._committed(name, before_batch, from_batch).select(*schema.fieldNames())
        base = self.base.get(name)
        if include_base and base is not None:
            rows = base.select(*schema.fieldNames()).unionByName(rows)
        return rows

    def _committed(self, name: str, before_batch: int | None = None,
                   from_batch: int | None = None) -> DataFrame:
        """A table's rows of committed batches, with their ``batch_id``."""
        committed = self._runs().select("batch_id", "attempt")
        if before_batch is not None:
            committed = committed.where(F.col("batch_id") < before_batch)
        if from_batch is not None:
            committed = committed.where(F.col("batch_id") >= from_batch)
        attempts = [r.attempt for r in committed.select("attempt").distinct().collect()]
        return (self._raw(name, schemas.STORE_TABLES[name], attempts)
                .join(committed, ["batch_id", "attempt"], "left_semi"))

    def listings(self, before_batch: int | None = None) -> DataFrame:
        return self.table("listings", before_batch)

    def prices(self, before_batch: int | None = None) -> DataFrame:
        return self.table("price_history", before_batch)

    def latest(self, before_batch: int | None = None) -> DataFrame:
        """Price rows among which every listing has its latest one.

        At most one row per listing and run that touched it, so the next run
        need not read the whole log. The base log is reduced once per store.
        """
        rows = self.table("latest", before_batch, include_base=False)
        if self.base["price_history"] is None:
            return rows
        found = _finished(self.spark, self._path("base_latest"))
        if found is None:
            found = f"{self._path('base_latest')}/{uuid.uuid4().hex}"
            latest_rows(self.base["price_history"]).select(*schemas.PRICE_COLUMNS).write.parquet(found)
        return self.spark.read.schema(schemas.PRICE_HISTORY).parquet(found).unionByName(rows)

    def rejects(self, before_batch: int | None = None) -> DataFrame:
        return self.table("rejects", before_batch)

    def max_committed_seq(self, before_batch: int | None = None) -> int | None:
        """The highest accepted seq of committed runs, or None."""
        runs = self._runs()
        if before_batch is not None:
            runs = runs.where(F.col("batch_id") < before_batch)
        return runs.agg(F.max("max_seq").alias("max_seq")).first()["max_seq"]

    def _new_attempt(self) -> str:
        self._written.add(attempt := f"a{uuid.uuid4().hex}")
        return attempt

    def _write(self, name: str, rows: DataFrame, attempt: str) -> None:
        """Write rows carrying a ``batch_id`` column under an attempt."""
        (rows.select(*schemas.STORE_TABLES[name].fieldNames(), F.col("batch_id").cast("bigint"))
         .write.parquet(self._attempt_path(name, attempt)))

    def _write_apart(self, name: str, rows: DataFrame, attempt: Column) -> None:
        """Write the rows of every batch into the folder of its own attempt."""
        (rows.withColumn("attempt", attempt).hint("rebalance", "attempt")
         .write.mode("append").partitionBy("attempt").parquet(self._path(name)))

    def commit(self, listings: DataFrame | None, prices: DataFrame | None,
               rejects: DataFrame | None, runs: DataFrame,
               landed: DataFrame | None = None,
               alerts: DataFrame | None = None, apart: bool = False) -> None:
        """Write one or more batches: data tables first, run rows last.

        The batches share files, unless they are to be kept ``apart``: then each
        has its own, as if it had been committed alone, and its run row names them.
        """
        attempt = self._new_attempt()
        own = F.concat(F.lit(f"{attempt}-"), F.col("batch_id").cast("string"))
        if apart:
            self._written |= {r.attempt for r in runs.select(own.alias("attempt")).collect()}
        latest = None if prices is None else latest_rows(prices, "batch_id")
        for name, rows in (("listings", listings), ("price_history", prices), ("latest", latest),
                           ("rejects", rejects), ("landed", landed),
                           ("alerts", alerts)):
            if rows is not None and apart:
                self._write_apart(name, rows.select(*schemas.STORE_TABLES[name].fieldNames(),
                                                    F.col("batch_id").cast("bigint")), own)
            elif rows is not None:
                self._write(name, rows.hint("rebalance"), attempt)
        records = runs.select(*[F.col(c).cast(schemas.RUNS[c].dataType) for c in schemas.RUNS.fieldNames()],
                              F.lit(time.time_ns()).alias("committed_at"),
                              (own if apart else F.lit(None).cast("string")).alias("own_attempt"))
        records.write.parquet(self._attempt_path("runs", attempt))

    def compact(self, rows_per_file: int = 1_000_000) -> None:
        """Merge the files of all runs; the content stays as it is.

        Readers that started before keep their files: those that this call
        replaces stay until the next one. Files replaced earlier are removed, if
        this object wrote them; run rows stay as a record. A run that is redone meanwhile wins, because the
        merged rows count as written just after the rows they replace. Broken
        off before its run rows are written, a call changes nothing.
        """
        ensure_checkpoint_dir(self.spark)
        live = self._runs().checkpoint()
        attempts = [r.attempt for r in live.select("attempt").distinct().collect()]
        replaced = self._written - set(attempts)
        attempt = self._new_attempt()
        for name in schemas.STORE_TABLES:
            rows = self._raw(name, schemas.STORE_TABLES[name], attempts).join(
                live, ["batch_id", "attempt"], "left_semi")
            n = rows.count()
            if n:
                self._write(name, rows.repartition(-(-n // rows_per_file)), attempt)
        (live.drop("attempt").withColumn("committed_at", F.col("committed_at") + 1)
         .coalesce(1).write.parquet(self._attempt_path("runs", attempt)))
        for old in replaced:
            for name in schemas.STORE_TABLES:
                remove(self.spark, self._attempt_path(name, old))
            self._written.remove(old)

    def files(self, name: str) -> list[str]:
        """The data files that a full read of a table opens."""
        attempts = [r.attempt for r in self._runs().select("attempt").distinct().collect()]
        base = self.base.get(name)
        stored = self._raw(name, schemas.STORE_TABLES[name], attempts).inputFiles()
        return [*stored, *(base.inputFiles() if base is not None else [])]
