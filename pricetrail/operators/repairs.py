"""Splice observations that came too late into a catalogue and price log.

A change-only log cannot simply take in an older price: it may make a later row
needless, or turn out to be its listing's first. Only the listings that late
observations touch are classified again; all others keep their rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.operators.history import price_log_rows


def touched_observations(observations: DataFrame, late: DataFrame) -> DataFrame:
    """All observations of the urls that have ``late`` ones."""
    return observations.join(late.select("url").distinct(), "url", "left_semi")


def log_corrections(classified: DataFrame, listings: DataFrame, logged: DataFrame) -> DataFrame:
    """What the log rows of the touched urls need to become right.

    ``classified`` holds all their observations, compared with the tables as they
    were before the first one. ``listings`` is the catalogue to repair and
    ``logged`` the price rows added since then. ``action`` is ``add``, ``withdraw``
    or ``change``: the row belongs to another listing id, because an earlier
    sighting was found. Withdrawn rows are given as they were, others as they
    must be.

    Columns: id, action, car_id, price, date.
    """
    urls = classified.select("url").distinct()
    touched = listings.join(urls, "url", "left_semi").select(F.col("id").alias("car_id"))
    old = logged.join(touched, "car_id", "left_semi").select("id", F.struct("car_id", "price", "date").alias("old"))
    new = price_log_rows(classified).select("id", F.struct("car_id", "price", "date").alias("new"))
    action = (F.when(F.col("old").isNull(), "add").when(F.col("new").isNull(), "withdraw")
              .when(F.col("old.car_id") != F.col("new.car_id"), "change"))
    return (old.join(new, "id", "full").select("id", action.alias("action"), F.coalesce("new", "old").alias("row"))
            .where("action is not null").select("id", "action", "row.*"))


def corrected_log(history: DataFrame, corrections: DataFrame) -> DataFrame:
    """The price log with corrections applied."""
    kept = history.join(corrections.select("id"), "id", "left_anti")
    return kept.select("id", "car_id", "price", "date").unionByName(
        corrections.where("action <> 'withdraw'").drop("action"))


def corrected_listings(listings: DataFrame, firsts: DataFrame) -> DataFrame:
    """The catalogue with the true first sightings of the touched new urls."""
    return (listings.join(firsts.select("url"), "url", "left_anti").select(*firsts.columns)
            .unionByName(firsts))
