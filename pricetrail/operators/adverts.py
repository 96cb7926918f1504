"""Operators on adverts: all urls that differ only in their query string.

Tracking links give one advert several urls, each of which the catalogue keeps
as a listing of its own. An advert is named by its url up to the first ``?``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.operators.history import ORDER
from pricetrail.operators.prices import latest_prices
from pricetrail.operators.sequence import with_previous


def advert_of(url: str = "url") -> Column:
    return F.substring_index(url, "?", 1)


def time_on_market(observations: DataFrame, listings: DataFrame,
                   quiet_days: int = 14) -> DataFrame:
    """How long adverts stay up, per make of their first sighting.

    An advert unseen for more than ``quiet_days`` at the end is withdrawn; the
    others are still open, and count as up for at least the days seen so far.
    The median is that of the product-limit estimate, NULL while more than half
    of the adverts outlast every observed duration. Adverts in ``listings``
    started before the observations and are left out.

    Adverts are reduced to counts per make and duration, so the windows see at
    most one row per make and day.

    Columns: make, adverts, withdrawn, median_days.
    """
    end = observations.agg(F.max("observed_on")).scalar()
    adverts = (observations.groupBy(advert_of().alias("advert"))
               .agg(F.min("observed_on").alias("first"), F.max("observed_on").alias("last"),
                    F.min_by("make", F.struct(*ORDER)).alias("make"))
               .join(listings.select(advert_of().alias("advert")), "advert", "left_anti"))
    lasted = adverts.groupBy("make", F.datediff("last", "first").alias("days")).agg(
        F.count(F.lit(1)).alias("adverts"),
        F.count_if(F.datediff(end, "last") > quiet_days).alias("withdrawn"))
    by_make = Window.partitionBy("make")
    still_up = F.sum("adverts").over(by_make.orderBy(F.desc("days")))
    survival = (lasted.withColumn("kept", 1 - F.col("withdrawn") / still_up)
                .withColumn("surviving", F.product("kept").over(by_make.orderBy("days"))))
    return survival.groupBy("make").agg(
        F.sum("adverts").alias("adverts"), F.sum("withdrawn").alias("withdrawn"),
        F.min(F.when(F.col("surviving") <= 0.5 + 1e-9, F.col("days").cast("long"))).alias("median_days"))


def duplicate_listings(listings: DataFrame) -> DataFrame:
    """Listings whose advert has a listing with a lesser id.

    Columns: id, url, kept_id, kept_url.
    """
    named = listings.select("id", "url", advert_of().alias("advert"))
    kept = (named.groupBy("advert")
            .agg(F.min("id").alias("kept_id"), F.min_by("url", "id").alias("kept_url"),
                 F.count(F.lit(1)).alias("n")).where("n > 1"))
    return named.join(kept, "advert").where("id > kept_id").select("id", "url", "kept_id", "kept_url")


def merged_price_log(observations: DataFrame, listings: DataFrame, history: DataFrame,
                     duplicates: DataFrame) -> DataFrame:
    """One change-only price log per advert, under the id of the listing kept.

    Takes the stored ``history`` and then every observation, under any url of
    its advert, whose price differs from the advert's preceding one.
    ``listings`` is the catalogue without ``duplicates``.

    Columns: id, car_id, price, date.
    """
    moved = duplicates.select(F.col("id").alias("car_id"), "kept_id")
    stored = history.join(moved, "car_id", "left").select(
        "id", F.coalesce("kept_id", "car_id").alias("car_id"), "price", "date")
    latest = latest_prices(stored).select("car_id", F.col("price").alias("stored_price"))
    adverts = (listings.select(advert_of().alias("advert"), F.col("id").alias("car_id"))
               .join(latest, "car_id", "left"))
    seen = with_previous(observations.select(advert_of().alias("advert"), *ORDER, "price"),
                         "advert", ORDER, ["price"], ["seq"], "seq", key_info=adverts)
    before = F.when(F.col("_first"), F.col("stored_price")).otherwise(F.col("prev_price"))
    changes = seen.where(~before.eqNullSafe(F.col("price"))).select(
        F.col("seq").alias("id"), "car_id", "price", F.col("observed_on").alias("date"))
    return stored.unionByName(changes)
