"""Market analytics over a catalogue (``listings``) and its price log.

Joins between the catalogue and the log are plain equi-joins on the
listing id; both sides grow with the data, so no side is forced to
broadcast. Adaptive execution turns a join into a broadcast only when the
materialised side is measured to be small, and splits skewed partitions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.functions import (format_money, format_percent,
                                  percent_change, week_start)
from pricetrail.operators.prices import (daily_close_prices, latest_prices,
                                         previous_prices)
from pricetrail.schemas import LISTING_COLUMNS

SEGMENT = ["make", "model", "year"]


def filter_listings(listings: DataFrame, make: str | None = None,
                    model: str | None = None) -> DataFrame:
    """Exact, case-sensitive make and model filters of the price lookups.

    An empty or absent make means no filter; the model filter applies only
    together with a make, and an empty model means no model filter.
    """
    if make:
        listings = listings.where(F.col("make") == F.lit(make))
        if model:
            listings = listings.where(F.col("model") == F.lit(model))
    return listings


def current_listings(listings: DataFrame, history: DataFrame,
                     make: str | None = None,
                     model: str | None = None) -> DataFrame:
    """Listings joined to their latest price; listings without a price drop.

    Columns: the listing columns, price, price_date.
    """
    picked = filter_listings(listings, make, model)
    latest = latest_prices(history).select(
        F.col("car_id").alias("id"), "price", F.col("date").alias("price_date"))
    return picked.join(latest, "id", "inner").select(
        *LISTING_COLUMNS, "price", "price_date")


def average_prices(current: DataFrame) -> DataFrame:
    """Latest-price statistics per make, model and year, in key order.

    Columns: make, model, year, avg_price, min_price, max_price, count.
    """
    return (current.groupBy(*SEGMENT)
            .agg(F.avg("price").alias("avg_price"),
                 F.min("price").alias("min_price"),
                 F.max("price").alias("max_price"),
                 F.count(F.lit(1)).alias("count"))
            .orderBy(*SEGMENT))


def total_listings(listings: DataFrame) -> DataFrame:
    """Number of listings in the catalogue."""
    return listings.agg(F.count(F.lit(1)).alias("total_listings"))


def top_makes(listings: DataFrame, k: int = 10) -> DataFrame:
    """The k makes with the most listings; ties by make, binary order.

    Columns: make, count.
    """
    return (listings.groupBy("make").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("make").asc_nulls_first())
            .limit(k))


def _changes(listings: DataFrame, history: DataFrame) -> DataFrame:
    prev = previous_prices(history)
    return prev.join(listings, prev["car_id"] == listings["id"], "inner")


def price_changes(listings: DataFrame, history: DataFrame,
                  as_of: _dt.date | str | None = None,
                  days: int | None = 1) -> DataFrame:
    """Listings whose latest close differs from the previous day's close.

    With ``days`` set, only changes with ``as_of - current_date <= days``
    (inclusive; later dates pass too). Ordered by percentage change,
    NULLs (rises from zero) first, ties by url.

    Columns: id, title, make, model, year, url, current_price,
    previous_price, price_change_percent.
    """
    joined = _changes(listings, history).where(
        F.col("current_price") != F.col("previous_price"))
    if days is not None:
        joined = joined.where(
            F.datediff(F.lit(as_of).cast("date"), F.col("current_date")) <= days)
    return (joined.select(
        "id", "title", "make", "model", "year", "url", "current_price",
        "previous_price",
        percent_change(F.col("current_price"), F.col("previous_price"))
        .alias("price_change_percent"))
        .orderBy(F.col("price_change_percent").asc_nulls_first(),
                 F.col("url").asc()))


def top_price_drops(listings: DataFrame, history: DataFrame,
                    k: int = 10) -> DataFrame:
    """The k largest percentage falls from previous to latest close.

    Columns: car ('make model year'), old_price, new_price, change_percent, url.
    """
    drops = _changes(listings, history).where(
        F.col("current_price") < F.col("previous_price"))
    car = F.concat(F.col("make"), F.lit(" "), F.col("model"), F.lit(" "),
                   F.col("year").cast("string"))
    return (drops.select(
        car.alias("car"), F.col("previous_price").alias("old_price"),
        F.col("current_price").alias("new_price"),
        percent_change(F.col("current_price"), F.col("previous_price"))
        .alias("change_percent"), "url")
        .orderBy(F.col("change_percent").asc(), F.col("url").asc())
        .limit(k))


def format_drops(drops: DataFrame) -> DataFrame:
    """Display form of price drops: two-decimal prices, percent with '%'."""
    return drops.select(
        "car", format_money(F.col("old_price")).alias("old_price"),
        format_money(F.col("new_price")).alias("new_price"),
        format_percent(F.col("change_percent")).alias("change_percent"),
        "url")


def find_deals(current: DataFrame, discount: float = 0.1,
               min_count: int = 3) -> DataFrame:
    """Listings at least ``discount`` below their segment's average price.

    Segments are (make, model, year) over non-zero prices with at least
    ``min_count`` listings. Segment statistics are a partial aggregation
    joined back on the segment key, so a hot segment never has to sit in
    one window partition.

    Columns: id, url, make, model, year, price, group_avg_price,
    group_count, discount_percent.
    """
    priced = current.where(F.col("price") > 0)
    groups = (priced.groupBy(*SEGMENT)
              .agg(F.avg("price").alias("group_avg_price"),
                   F.count(F.lit(1)).alias("group_count"))
              .where(F.col("group_count") >= min_count))
    joined = priced.join(groups, SEGMENT, "inner")
    return (joined.where(F.col("price") <= F.lit(1 - discount) * F.col("group_avg_price"))
            .select("id", "url", "make", "model", "year", "price",
                    "group_avg_price", "group_count",
                    ((F.col("group_avg_price") - F.col("price"))
                     / F.col("group_avg_price") * F.lit(100))
                    .alias("discount_percent")))


def approx_segment_median_prices(current: DataFrame,
                                 accuracy: int = 10000) -> DataFrame:
    """Approximate median latest price per segment over non-zero prices.

    ``percentile_approx`` keeps a mergeable quantile summary per segment
    (rank error about 1/accuracy), combined map-side.

    Columns: make, model, year, median_price, listings.
    """
    return (current.where(F.col("price") > 0).groupBy(*SEGMENT)
            .agg(F.percentile_approx("price", 0.5, accuracy).alias("median_price"),
                 F.count(F.lit(1)).alias("listings")))


def market_trend(listings: DataFrame, history: DataFrame,
                 as_of: _dt.date | str) -> DataFrame:
    """Weekly average non-zero price in force per make, and its change.

    Weeks run Monday to Sunday, from the week of the log's earliest date to
    the week of ``as_of``. A listing's price in force in a week is its daily
    close on its latest logged date on or before that Sunday; listings never
    expire.

    Each listing's log is reduced to one closing price per week with changes.
    A price counts in every week until the next one; these rows are averaged
    per make and week before anything is shuffled.

    Columns: make, week_start, week_end, avg_price, listings, change_percent.
    """
    end_week = week_start(F.lit(as_of).cast("date"))
    closes = daily_close_prices(history).select("car_id", "date", "price")
    weekly = (closes.withColumn("week", week_start(F.col("date")))
              .groupBy("car_id", "week")
              .agg(F.max(F.struct("date", "price")).alias("c"))
              .select("car_id", "week", F.col("c.price").alias("price")))
    by_week = Window.partitionBy("car_id").orderBy("week")
    ranges = (weekly.withColumn("until", F.lead("week").over(by_week))
              .join(listings.select(F.col("id").alias("car_id"), "make"),
                    "car_id", "inner")
              .where(F.col("make").isNotNull() & (F.col("price") > 0)
                     & (F.col("week") <= end_week)))
    last = F.least(F.coalesce(F.date_sub("until", 7), end_week), end_week)
    in_force = ranges.select("make", "price", F.explode(
        F.sequence("week", last, F.expr("INTERVAL 7 DAYS"))).alias("week"))
    by_make = Window.partitionBy("make").orderBy("week")
    averaged = (in_force.groupBy("make", "week")
                .agg(F.avg("price").alias("avg_price"), F.count(F.lit(1)).alias("listings"))
                .withColumn("prev_avg", F.when(
                    F.lag("week").over(by_make) == F.date_sub("week", 7),
                    F.lag("avg_price").over(by_make))))
    return (averaged.select("make", F.col("week").alias("week_start"),
                    F.date_add(F.col("week"), 6).alias("week_end"),
                    "avg_price", "listings",
                    (F.try_divide(F.col("avg_price") - F.col("prev_avg"),
                                  F.col("prev_avg")) * F.lit(100))
                    .alias("change_percent")))


def price_drop_streaks(listings: DataFrame, history: DataFrame) -> DataFrame:
    """Each listing's longest run of consecutive price drops.

    Works on daily closes above 0. A higher close ends a run; an equal one
    neither ends nor lengthens it. Among equally long runs the latest counts;
    listings without a drop are absent. Columns: id, url, drops, start_price,
    end_price, total_fall, fall_percent, first_drop_on, last_drop_on.
    """
    by_day = Window.partitionBy("car_id").orderBy("date")
    closes = (daily_close_prices(history).where(F.col("price") != 0)
              .withColumn("before", F.lag("price").over(by_day))
              .withColumn("run", F.count_if(F.col("price") > F.col("before")).over(by_day)))
    runs = (closes.where(F.col("price") < F.col("before")).groupBy("car_id", "run").agg(
        F.count(F.lit(1)).alias("drops"), F.min_by("before", "date").alias("start_price"),
        F.max_by("price", "date").alias("end_price"), F.min("date").alias("first_drop_on"),
        F.max("date").alias("last_drop_on")))
    longest = runs.groupBy("car_id").agg(F.max(F.struct(
        "drops", "run", "start_price", "end_price", "first_drop_on", "last_drop_on")).alias("r"))
    fall = F.col("start_price") - F.col("end_price")
    return (longest.select(F.col("car_id").alias("id"), "r.*").join(listings.select("id", "url"), "id")
            .select("id", "url", "drops", "start_price", "end_price", fall.alias("total_fall"),
                    (fall / F.col("start_price") * 100).alias("fall_percent"),
                    "first_drop_on", "last_drop_on"))


def segment_supply_trend(observations: DataFrame) -> DataFrame:
    """Distinct listings seen per make, model and week, and their mean price.

    A listing counts under the make and model of its first sighting, with its
    last price of the week; unknown prices (0) stay out of the mean. Changes
    are percentages of the week just before, NULL without one. Columns: make,
    model, week_start, listings, avg_price, listings_change_percent,
    price_change_percent.
    """
    seen = F.struct("observed_on", "seq")
    weekly = observations.groupBy("url", week_start(F.col("observed_on")).alias("week_start")).agg(
        F.max_by("price", seen).alias("price"),
        F.min(F.struct("observed_on", "seq", "make", "model")).alias("first"))
    # One row per week is left of every listing, however often it was seen.
    named = weekly.withColumn("first", F.min("first").over(Window.partitionBy("url")))
    supply = named.groupBy("first.make", "first.model", "week_start").agg(
        F.count(F.lit(1)).alias("listings"), F.avg(F.nullif("price", F.lit(0.0))).alias("avg_price"))
    by_week = Window.partitionBy("make", "model").orderBy("week_start")
    follows = F.lag("week_start").over(by_week) == F.date_sub("week_start", 7)

    def change(name: str):
        percent = percent_change(F.col(name), F.lag(name).over(by_week))
        return F.when(follows, F.when(F.abs(percent) <= 1e-9, 0.0).otherwise(percent))

    return supply.select("*", change("listings").alias("listings_change_percent"),
                         change("avg_price").alias("price_change_percent"))


def depreciation_rates(current: DataFrame) -> DataFrame:
    """The share of its price that a make and model keeps per year of age.

    Fits the logarithm of the price on the model year by least squares, every
    listing weighing the same. ``regr_slope`` merges centred moments, so the
    sums stay exact for large segments and combine before the shuffle. Unknown
    prices and years (0) stay out, and so do segments of a single year.

    Columns: make, model, retained_percent (above 100 where older cars are
    dearer), listings, oldest_year, newest_year.
    """
    slope = F.regr_slope(F.log("price"), F.col("year").cast("double"))
    return (current.where((F.col("price") > 0) & (F.col("year") > 0)).groupBy("make", "model")
            .agg((F.exp(-slope) * 100).alias("retained_percent"),
                 F.count(F.lit(1)).alias("listings"),
                 F.min("year").alias("oldest_year"), F.max("year").alias("newest_year"))
            .where(F.col("oldest_year") < F.col("newest_year")))
