"""Page operators: keep the pages a daily run requests, split them into
cards and normalise the cards of every profiled site."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail import schemas
from pricetrail.functions import utc_date
from pricetrail.operators import cards as C
from pricetrail.operators import extract as X
from pricetrail.session import in_small_batches

# Ship the extraction code to Python workers by value, so executors need
# only the standard library and pandas, not this package.
cloudpickle.register_pickle_by_value(X)


def scan_pages(pages: DataFrame, profiles: DataFrame) -> DataFrame:
    """Successful result pages 1..max_pages of profiled sites, once each.

    Columns: page_id, website, page_no, fetched_at, html.
    """
    prof = profiles.select("website", "max_pages")
    kept = (pages.where(F.col("status") == 200)
            .join(prof, "website", "inner")
            .where(F.col("page_no").between(F.lit(1), F.col("max_pages"))))
    return (kept.dropDuplicates(["page_id"])
            .select("page_id", "website", "page_no", "fetched_at", "html"))


def skipped_pages(pages: DataFrame) -> DataFrame:
    """Landed pages skipped for a status other than 200, per site."""
    return (pages.where(F.col("status") != 200).groupBy("website")
            .agg(F.count_distinct("page_id").alias("skipped_pages")))


def extract_cards(kept_pages: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per card of each kept page, with that page's profile."""
    in_small_batches(kept_pages.sparkSession)
    prof = profiles.select("website", *X.PROFILE_FIELDS)
    with_profile = kept_pages.join(prof, "website", "inner").select(
        "page_id", "website", "fetched_at", "html", *X.PROFILE_FIELDS)
    return with_profile.mapInPandas(X.extract_batches, schemas.CARDS)


def site_observations(pages: DataFrame, profiles: DataFrame) -> DataFrame:
    """Normalised cards of all profiled sites' kept pages (accepted and
    rejected, with ``reason``)."""
    cards = extract_cards(scan_pages(pages, profiles), profiles)
    return C.normalize_cards(cards, profiles)


def fetch_status_counts(pages: DataFrame) -> DataFrame:
    """Distinct landed pages per site, UTC fetch day and HTTP status."""
    return (pages.groupBy("website", utc_date(F.col("fetched_at")).alias("fetch_date"), "status")
            .agg(F.count_distinct("page_id").alias("pages")))
