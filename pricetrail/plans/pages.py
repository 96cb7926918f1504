"""Jobs over landed result pages (``fetched_pages``) and ``site_profiles``.

Site jobs turn kept pages into observations and write the cards they skip
to a rejects table; the daily run merges every site's observations into
the stored catalogue and log, refreshes the report and returns counts; the
backfill rebuilds the catalogue from pages alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.operators import cards as C
from pricetrail.operators import history as H
from pricetrail.operators import pages as PG
from pricetrail.plans.report import publish_report
from pricetrail.plans.store import ListingStore
from pricetrail.session import ensure_checkpoint_dir, fresh_dir
from pricetrail.sources import (read_known_listings, read_known_prices,
                                read_pages, read_profiles)


def _profiles(spark: SparkSession, root: str, website: str | None = None) -> DataFrame:
    prof = read_profiles(spark, root)
    if website is not None:
        prof = prof.where(F.col("website") == website)
    return prof


def _materialized(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def site_listings(pages: DataFrame, profiles: DataFrame,
                  rejects_path: str | None = None) -> DataFrame:
    """Observations of the kept pages of the given profiles.

    Rejected cards are written to ``rejects_path`` (seq, website,
    listing_id, reason) when given.
    """
    normalized = _materialized(PG.site_observations(pages, profiles))
    if rejects_path is not None:
        C.rejected(normalized).write.mode("overwrite").parquet(rejects_path)
    return C.accepted(normalized)


def scan_pages(spark: SparkSession, root: str) -> DataFrame:
    """Kept pages; the count of skipped non-200 pages per site is written
    beside the job's other outputs."""
    pages, prof = read_pages(spark, root), _profiles(spark, root)
    PG.skipped_pages(pages).write.parquet(fresh_dir(spark, "skipped-pages"))
    return PG.scan_pages(pages, prof)


def extract_cards(spark: SparkSession, root: str) -> DataFrame:
    prof = _profiles(spark, root)
    return PG.extract_cards(PG.scan_pages(read_pages(spark, root), prof), prof)


def _site_job(spark: SparkSession, root: str, website: str | None) -> DataFrame:
    return site_listings(read_pages(spark, root), _profiles(spark, root, website),
                         fresh_dir(spark, "rejects"))


def positional_listings(spark: SparkSession, root: str) -> DataFrame:
    return _site_job(spark, root, "ruedas")


def scanned_listings(spark: SparkSession, root: str) -> DataFrame:
    return _site_job(spark, root, "vitrina")


def custom_site_listings(spark: SparkSession, root: str, website: str = "motorlista") -> DataFrame:
    """The extraction job driven by a user's own profile row."""
    return _site_job(spark, root, website)


def all_site_observations(spark: SparkSession, root: str) -> DataFrame:
    return _site_job(spark, root, None)


def page_card_rejects(spark: SparkSession, root: str) -> DataFrame:
    return C.rejected(PG.site_observations(read_pages(spark, root), _profiles(spark, root)))


def fetch_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return PG.fetch_status_counts(read_pages(spark, root))


def rebuild_listings_from_pages(spark: SparkSession, root: str) -> DataFrame:
    """Backfill the catalogue and log from all kept pages, in fetch order."""
    out = fresh_dir(spark, "rebuild")
    obs = site_listings(read_pages(spark, root), _profiles(spark, root), f"{out}/rejects")
    classified = _materialized(H.classify(obs))
    H.new_listing_rows(classified).write.parquet(f"{out}/listings")
    H.price_log_rows(classified).write.parquet(f"{out}/price_history")
    return spark.read.parquet(f"{out}/listings")


def ingest_pages(spark: SparkSession, pages: DataFrame, profiles: DataFrame,
                 store: ListingStore, batch_id: int, report_root: str | None = None,
                 committed_max_seq: int | None = None) -> DataFrame:
    """One daily run: extract, classify against the store, append, report.

    Cards whose seq is at or below ``committed_max_seq`` (already covered by
    an earlier run) are rejected as ``late``. Returns per-site counts and a
    total row (website NULL): new_listings, updated_prices, rejected_cards.
    """
    normalized = PG.site_observations(pages, profiles)
    if committed_max_seq is not None:
        normalized = normalized.withColumn("reason", F.when(
            F.col("reason").isNull() & (F.col("seq") <= F.lit(committed_max_seq)),
            F.lit("late")).otherwise(F.col("reason")))
    normalized = _materialized(normalized)
    classified = _materialized(H.classify(
        C.accepted(normalized), store.listings(batch_id), store.latest(batch_id)))
    bid = F.lit(batch_id).cast("bigint").alias("batch_id")
    rejects = C.rejected(normalized)
    site_counts = (profiles.select("website")
                   .join(classified.groupBy("website").agg(
                       F.count_if(F.col("status") == "new").alias("new_listings"),
                       F.count_if(F.col("status") == "updated").alias("updated_prices")),
                       "website", "left")
                   .join(rejects.groupBy("website").agg(
                       F.count(F.lit(1)).alias("rejected_cards")), "website", "left")
                   .na.fill(0, ["new_listings", "updated_prices", "rejected_cards"]))
    totals = site_counts.agg(*[F.sum(c).cast("bigint").alias(c) for c in
                               ("new_listings", "updated_prices", "rejected_cards")])
    counts = _materialized(site_counts.unionByName(
        totals.withColumn("website", F.lit(None).cast("string"))))
    max_seq = classified.agg(F.max("seq").alias("m")).first()["m"]
    if committed_max_seq is not None:
        max_seq = max(v for v in (max_seq, committed_max_seq) if v is not None)
    run = counts.where(F.col("website").isNull()).select(
        bid, F.lit(None).cast("date").alias("batch_date"),
        F.lit(None).cast("bigint").alias("rows_in"), F.lit(0).alias("late_rows"),
        "new_listings", "updated_prices", "rejected_cards",
        F.lit(max_seq).cast("bigint").alias("max_seq"))
    store.commit(H.new_listing_rows(classified).select("*", bid),
                 H.price_log_rows(classified).select("*", bid),
                 rejects.select("*", bid), run)
    if report_root is not None:
        publish_report(spark, store.listings(), store.prices(), report_root)
    return counts.select("website", "new_listings", "updated_prices", "rejected_cards")


def daily_ingest_run(spark: SparkSession, root: str, batch_id: int = 1) -> DataFrame:
    """The daily job over all landed pages as one run."""
    out = fresh_dir(spark, "daily")
    store = ListingStore(spark, f"{out}/store", base_listings=read_known_listings(spark, root),
                         base_prices=read_known_prices(spark, root))
    return ingest_pages(spark, read_pages(spark, root), _profiles(spark, root), store,
                        batch_id, report_root=f"{out}/report")
