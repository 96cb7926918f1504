"""Operators over the change-only price log (``id, car_id, price, date``).

A listing's price is a step function: one row per logged change, at day
grain, with the greater ``id`` being the later change of a day. All
"latest" and "previous" lookups are aggregations or bounded windows:

* per-listing latest price is a hash/sort aggregate with map-side partial
  aggregation, so a listing with a huge log never lands in one task whole;
* per-day closes are aggregated on ``(car_id, date)`` first, so the windows
  that follow see at most one row per listing and day.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.functions import percent_change as pct


def date_id_key(date: Column, id_: Column) -> Column:
    """One fixed-width sort key for (date, id): days * 2^64 + (id + 2^63).

    A decimal(38,0) key keeps the aggregation buffer fixed-width, so
    ``max_by`` runs as a hash aggregate instead of a sort aggregate.
    """
    days = F.unix_date(date).cast("decimal(10,0)")
    shifted = id_.cast("decimal(20,0)") + F.lit(Decimal(2 ** 63)).cast("decimal(20,0)")
    return days * F.lit(Decimal(2 ** 64)).cast("decimal(20,0)") + shifted


def latest_prices(history: DataFrame) -> DataFrame:
    """Each listing's most recent price: greatest date, then greatest id.

    Columns: car_id, price, date.
    """
    return (history.groupBy("car_id")
            .agg(F.max_by("price", date_id_key(F.col("date"), F.col("id"))).alias("price"),
                 F.max("date").alias("date")))


def latest_rows(history: DataFrame, *by: str) -> DataFrame:
    """The row of the log that holds each listing's latest price, within ``by``."""
    key = date_id_key(F.col("date"), F.col("id"))
    return history.groupBy(*by, "car_id").agg(
        F.max_by("id", key).alias("id"), F.max_by("price", key).alias("price"), F.max("date").alias("date"))


def daily_close_prices(history: DataFrame) -> DataFrame:
    """Closing price per listing and day (the day's greatest id) and the
    number of changes logged that day.

    Columns: car_id, date, price, changes.
    """
    return (history.groupBy("car_id", "date")
            .agg(F.max_by("price", "id").alias("price"),
                 F.count(F.lit(1)).alias("changes")))


def previous_prices(history: DataFrame) -> DataFrame:
    """Latest daily close paired with the close of the latest earlier day.

    Listings with a single logged day drop out. The top-2 filter on
    ``row_number`` plans as a WindowGroupLimit, which trims every listing to
    two rows before and after the shuffle.

    Columns: car_id, current_price, current_date, previous_price, previous_date.
    """
    closes = daily_close_prices(history).select("car_id", "date", "price")
    newest_first = Window.partitionBy("car_id").orderBy(F.col("date").desc())
    top2 = (closes.withColumn("rn", F.row_number().over(newest_first))
            .where(F.col("rn") <= 2))
    paired = (top2
              .withColumn("previous_price", F.lead("price").over(newest_first))
              .withColumn("previous_date", F.lead("date").over(newest_first))
              .where((F.col("rn") == 1) & F.col("previous_date").isNotNull()))
    return paired.select("car_id", F.col("price").alias("current_price"),
                         F.col("date").alias("current_date"),
                         "previous_price", "previous_date")


def price_percent_changes(history: DataFrame) -> DataFrame:
    """Percentage change from previous to current close for every listing
    with a previous day. NULL when the previous price is 0.

    Columns: car_id, previous_price, current_price, change_percent.
    """
    prev = previous_prices(history)
    return prev.select("car_id", "previous_price", "current_price",
                       pct(F.col("current_price"), F.col("previous_price"))
                       .alias("change_percent"))


def price_validity_ranges(history: DataFrame) -> DataFrame:
    """The log restated as ranges: the closing price of each logged day holds
    from that day until the listing's next logged day (exclusive), or
    open-ended (NULL) for its last day.

    Columns: car_id, valid_from, valid_to, price.
    """
    closes = daily_close_prices(history)
    by_day = Window.partitionBy("car_id").orderBy("date")
    return closes.select("car_id", F.col("date").alias("valid_from"),
                         F.lead("date").over(by_day).alias("valid_to"),
                         "price")


def repriced_listings(history: DataFrame) -> DataFrame:
    """Number of listings with more than one logged price row."""
    return (history.groupBy("car_id").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .agg(F.count(F.lit(1)).alias("repriced_listings")))
