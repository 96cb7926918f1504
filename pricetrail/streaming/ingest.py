"""Streaming ingest: landed files are read as a stream and every
micro-batch is merged into a listing store with ``foreachBatch``.

Stored tables are the state: the last price of a listing never expires,
so no watermark or in-memory state store is used. Every micro-batch
writes its batches as one attempt and its run rows last, so a micro-batch
replayed after a restart replaces the rows of its batches; the
stream checkpoint makes each landed file count once.

Sightings are grouped into landing-day runs. When more rows of an already
recorded day arrive, that day is redone from its kept raw rows plus the new
ones, so the result never depends on how files fall into triggers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail import schemas
from pricetrail.functions import utc_date
from pricetrail.plans.ingest import batch_id_of, ingest_observations
from pricetrail.plans.pages import ingest_pages
from pricetrail.plans.store import ListingStore
from pricetrail.session import ensure_checkpoint_dir


def _sightings_batch(store: ListingStore, with_alerts: bool):
    def run(batch: DataFrame, epoch_id: int) -> None:
        days = batch.select(batch_id_of(utc_date(F.col("landed_at"))).alias("b"))
        first = days.agg(F.min("b")).first()[0]
        if first is None:
            return
        reopened = store.table("landed", include_base=False, from_batch=int(first))
        rows = batch.select(*schemas.SIGHTINGS.fieldNames()).unionByName(reopened)
        # The reopened days are rewritten below, so read their rows first.
        ensure_checkpoint_dir(batch.sparkSession)
        rows = rows.checkpoint(eager=True)
        ingest_observations(rows, store, first_batch=int(first), keep_landed=True,
                            with_alerts=with_alerts)
    return run


def _reader(spark: SparkSession, schema, name_glob: str | None,
            max_files_per_trigger: int | None):
    reader = spark.readStream.schema(schema)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader


def stream_sightings(spark: SparkSession, source: str, store: ListingStore,
                     checkpoint: str, max_files_per_trigger: int | None = None,
                     with_alerts: bool = False, name_glob: str | None = None) -> None:
    """Ingest every sightings file landed in the folder ``source`` whose
    name matches ``name_glob`` (all files when None), available now."""
    reader = _reader(spark, schemas.SIGHTINGS, name_glob, max_files_per_trigger)
    query = (reader.parquet(source).writeStream
             .foreachBatch(_sightings_batch(store, with_alerts))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _pages_batch(spark: SparkSession, profiles: DataFrame, store: ListingStore,
                 report_root: str | None):
    def run(batch: DataFrame, epoch_id: int) -> None:
        batch_id = int(epoch_id) + 1
        ingest_pages(spark, batch, profiles, store, batch_id, report_root=report_root,
                     committed_max_seq=store.max_committed_seq(batch_id))
    return run


def stream_pages(spark: SparkSession, source: str, profiles: DataFrame,
                 store: ListingStore, checkpoint: str, report_root: str | None = None,
                 max_files_per_trigger: int | None = None,
                 name_glob: str | None = None) -> None:
    """Run the daily page ingest on every newly landed pages file in the
    folder ``source``; one run (batch) per trigger."""
    reader = _reader(spark, schemas.PAGES, name_glob, max_files_per_trigger)
    query = (reader.parquet(source).writeStream
             .foreachBatch(_pages_batch(spark, profiles, store, report_root))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
