"""Streaming jobs over the landed tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetrail.plans.store import ListingStore
from pricetrail.session import fresh_dir
from pricetrail.sources import read_known_listings, read_known_prices, read_profiles
from pricetrail.streaming.ingest import stream_pages, stream_sightings


def _landed(root: str, table: str) -> str:
    """The table's files, whether it is one file or a folder of part files.

    A stream accepts a single file only through a pattern.
    """
    return f"{root}/{table}.parque[t]"


def _store(spark: SparkSession, root: str, out: str) -> ListingStore:
    return ListingStore(spark, f"{out}/store", base_listings=read_known_listings(spark, root),
                        base_prices=read_known_prices(spark, root))


def stream_observation_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed sightings into a store; returns the price rows added."""
    out = fresh_dir(spark, "stream-sightings")
    store = _store(spark, root, out)
    stream_sightings(spark, _landed(root, "sightings"), store, f"{out}/checkpoint")
    return store.table("price_history", include_base=False)


def stream_listing_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed sightings and return the alerts emitted once each."""
    out = fresh_dir(spark, "stream-alerts")
    store = _store(spark, root, out)
    stream_sightings(spark, _landed(root, "sightings"), store, f"{out}/checkpoint",
                     with_alerts=True)
    return store.table("alerts", include_base=False)


def stream_page_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed pages through the daily ingest; returns the price
    rows added."""
    out = fresh_dir(spark, "stream-pages")
    store = _store(spark, root, out)
    stream_pages(spark, _landed(root, "fetched_pages"), read_profiles(spark, root), store,
                 f"{out}/checkpoint", report_root=f"{out}/report")
    return store.table("price_history", include_base=False)
