"""Batch ingest of landed observations into a listing store.

Runs are the UTC landing dates of the rows, in date order. A row is late
when its ``seq`` is at or below the highest ``seq`` of an earlier run (a
change-only log cannot splice it in); late rows go to rejects with reason
``late``. The accepted rows of all runs are classified in one pass, which
equals classifying run after run against the state each run leaves,
because every accepted row of a run is newer than all rows of earlier runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.functions import utc_date
from pricetrail import schemas
from pricetrail.operators.history import (classify, listing_alerts,
                                          new_listing_rows, price_log_rows)
from pricetrail.plans.store import ListingStore
from pricetrail.session import ensure_checkpoint_dir, fresh_dir


def batch_id_of(batch_date) -> F.Column:
    """A run's batch id: its landing date as days since 1970-01-01."""
    return F.unix_date(batch_date).cast("bigint")


def flag_late(sightings: DataFrame, committed_max_seq: int | None = None) -> DataFrame:
    """Add ``batch_date`` and ``is_late`` to every landed row.

    ``committed_max_seq`` is the highest seq accepted by runs committed
    before these rows, if any.
    """
    landed = sightings.withColumn("batch_date", utc_date(F.col("landed_at")))
    per_day = landed.groupBy("batch_date").agg(F.max("seq").alias("day_max"))
    # One row per landing day: a window over the whole (small) day table.
    earlier = Window.orderBy("batch_date").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_day.withColumn("prior_max", F.max("day_max").over(earlier))
    if committed_max_seq is not None:
        prior = prior.withColumn("prior_max", F.greatest(
            F.col("prior_max"), F.lit(committed_max_seq).cast("bigint")))
    # Written once, the day table has a known size, by which Spark picks the join.
    path = fresh_dir(sightings.sparkSession, "landing-days")
    prior = prior.select("batch_date", "prior_max")
    prior.write.parquet(path)
    prior = sightings.sparkSession.read.schema(prior.schema).parquet(path)
    return (landed.join(prior, "batch_date", "inner")
            .withColumn("is_late", F.coalesce(F.col("seq") <= F.col("prior_max"),
                                              F.lit(False)))
            .drop("prior_max"))


def late_sightings(sightings: DataFrame) -> DataFrame:
    """Rows that land after a later-fetched row was accepted.

    Columns: seq, batch_date, url, reason ('late'); one row per late
    (seq, batch_date).
    """
    return (flag_late(sightings).where(F.col("is_late"))
            .groupBy("seq", "batch_date").agg(F.first("url").alias("url"))
            .select("seq", "batch_date", "url", F.lit("late").alias("reason")))


def ingest_observations(sightings: DataFrame, store: ListingStore,
                        first_batch: int | None = None, keep_landed: bool = False,
                        with_alerts: bool = False, apart: bool = False) -> DataFrame:
    """Ingest landed rows, one run per landing day, and return the run rows.

    State is the store as left by runs before the earliest run ingested
    here, so rerunning the same rows rewrites the same batches and changes
    nothing. Writes new listings, price rows and late rejects per batch,
    then the run rows last.

    With ``keep_landed`` the raw rows are kept per run (so a run can be
    redone when more of its rows land); with ``with_alerts`` the run's
    new-listing and price-drop alerts are written too. With ``apart`` each run
    has files of its own, as if the runs had been ingested one by one.

    Columns: batch_date, rows_in, late_rows, new_listings, updated_prices,
    max_seq.
    """
    spark = sightings.sparkSession
    landed = sightings.withColumn("batch_date", utc_date(F.col("landed_at")))
    if first_batch is None:
        first = landed.agg(F.min(batch_id_of(F.col("batch_date"))).alias("b")).first()["b"]
        first_batch = int(first) if first is not None else 0
    committed_max = store.max_committed_seq(first_batch)
    flagged = flag_late(sightings, committed_max)
    flagged = flagged.withColumn("batch_id", batch_id_of(F.col("batch_date")))
    # Late rejects, run counts and classification all read the flagged rows.
    ensure_checkpoint_dir(spark)
    flagged = flagged.checkpoint(eager=True)
    accepted = flagged.where(~F.col("is_late"))
    classified = classify(accepted, store.listings(first_batch),
                          store.latest(first_batch), carry=["batch_id"])
    ensure_checkpoint_dir(classified.sparkSession)
    classified = classified.checkpoint(eager=True)

    late = (flagged.where(F.col("is_late"))
            .groupBy("seq", "batch_id").agg(
                F.first("website").alias("website"),
                F.first("listing_id").alias("listing_id"))
            .withColumn("reason", F.lit("late")))
    listings = new_listing_rows(classified, extra=["batch_id"])
    prices = price_log_rows(classified, extra=["batch_id"])

    day_in = flagged.groupBy("batch_id", "batch_date").agg(
        F.count_distinct("seq").alias("rows_in"),
        F.count_distinct(F.when(F.col("is_late"), F.col("seq"))).alias("late_rows"))
    day_out = classified.groupBy("batch_id").agg(
        F.count_if(F.col("status") == "new").alias("new_listings"),
        F.count_if(F.col("status") == "updated").alias("updated_prices"),
        F.max("seq").alias("day_max"))
    upto = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    runs = (day_in.join(day_out, "batch_id", "left")
            .select("batch_id", "batch_date", "rows_in", "late_rows",
                    F.coalesce("new_listings", F.lit(0)).alias("new_listings"),
                    F.coalesce("updated_prices", F.lit(0)).alias("updated_prices"),
                    F.lit(0).alias("rejected_cards"),
                    F.greatest(F.max("day_max").over(upto),
                               F.lit(committed_max).cast("bigint"))
                    .alias("max_seq")))
    landed_rows = (flagged.select(*schemas.SIGHTINGS.fieldNames(), "batch_id")
                   if keep_landed else None)
    alerts = (listing_alerts(classified.drop("price_ok")).join(
        classified.select("seq", "batch_id"), "seq", "inner") if with_alerts else None)
    store.commit(listings, prices, late.select("seq", "website", "listing_id",
                                              "reason", "batch_id"), runs,
                 landed=landed_rows, alerts=alerts, apart=apart)
    return (store.runs().where(F.col("batch_id") >= first_batch)
            .select("batch_date", "rows_in", "late_rows", "new_listings",
                    "updated_prices", "max_seq"))
