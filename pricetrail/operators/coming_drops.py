"""Which adverts will soon be cheaper, learnt from past price moves.

Time up to the cutoff is cut into periods of equal length. An advert's state at
the end of a period is what a buyer can see then: how long it has been up, how
often its price has moved and how long ago it last did. A past state is followed
by a drop if the advert's last price in the next period is lower.

The share of drops is counted for every value of every trait. Together they give
the log-odds of a drop, as if the traits were independent (naive Bayes). The
counts are whole numbers in a table of fixed size, so the result is the same
on every run, and only that small table reaches the driver.
"""

from __future__ import annotations

import datetime as dt
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SMOOTHING = 20.0


def advert_states(sightings: DataFrame, cutoff: dt.date, days: int) -> DataFrame:
    """``url, period, last_price, traits, drops_next``, one row per advert and period.

    Period 0 ends at the cutoff, period 1 ``days`` earlier. ``traits`` are bounded
    whole numbers. ``drops_next`` is null if the next period has no sighting.
    """
    # One row per advert and day bounds the windows, however often it is seen.
    closes = (sightings.where(F.col("observed_on") <= F.lit(cutoff))
              .groupBy("url", "observed_on").agg(F.max_by("price", "seq").alias("price")))
    by_day = Window.partitionBy("url").orderBy("observed_on")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    moved = closes.withColumn("moved", F.col("price") != F.lag("price").over(by_day))
    age = F.date_diff("observed_on", F.min("observed_on").over(so_far))
    still = F.date_diff("observed_on", F.max(F.when(F.col("moved"), F.col("observed_on"))).over(so_far))
    states = moved.select(
        "url", "observed_on", "price",
        F.floor(F.date_diff(F.lit(cutoff), "observed_on") / days).alias("period"),
        F.array(F.least(F.floor(2 * F.log2(1 + age)), F.lit(20)),
                F.least(F.count_if("moved").over(so_far), F.lit(6)),
                F.coalesce(F.least(F.floor(still / 14), F.lit(4)), F.lit(-1))).alias("traits"))
    last = states.groupBy("url", "period").agg(
        F.max_by(F.struct("price", "traits"), "observed_on").alias("state"))
    later = Window.partitionBy("url").orderBy(F.desc("period"))
    follows = F.lead("period").over(later) == F.col("period") - 1
    return last.select("url", "period", F.col("state.price").alias("last_price"), "state.traits",
                       F.when(follows, F.lead("state.price").over(later) < F.col("state.price")).alias("drops_next"))


def _log_odds(states: DataFrame) -> Column:
    """The learnt log-odds of a drop as an expression over ``traits``."""
    counts = (states.where("drops_next is not null").select("drops_next", F.posexplode("traits"))
              .groupBy("pos", "col").agg(F.count("*").alias("n"), F.count_if("drops_next").alias("drops"))
              .orderBy("pos", "col").collect())
    total = sum(r.n for r in counts if r.pos == 0)
    drops = sum(r.drops for r in counts if r.pos == 0)
    share = (drops + 1) / (total + 2)
    prior = log(share / (1 - share))
    odds = F.lit(prior)
    for pos in sorted({r.pos for r in counts}):
        weight = F.lit(0.0)
        for r in (r for r in counts if r.pos == pos):
            seen = (r.drops + SMOOTHING * share) / (r.n + SMOOTHING)
            weight = F.when(F.col("traits")[pos] == r.col, log(seen / (1 - seen)) - prior).otherwise(weight)
        odds = odds + weight
    return odds


def coming_price_drops(sightings: DataFrame, days: int = 14) -> DataFrame:
    """``url, last_price, drop_probability`` of the adverts seen lately.

    The cutoff lies ``days`` before the last sighting; adverts seen in the
    ``days`` up to it are returned, with the chance that their price is lower
    ``days`` later. Sightings without a price above 0 are left out. Without past
    periods every advert gets the same chance; without sightings there are no rows.
    """
    priced = sightings.where("price > 0 and not isnan(price) and url is not null and observed_on is not null")
    last = priced.agg(F.max("observed_on")).first()[0]
    cutoff = (last or dt.date(1970, 1, 1)) - dt.timedelta(days=days)
    states = advert_states(priced, cutoff, days)
    return states.where("period = 0").select(
        "url", "last_price", (1 / (1 + F.exp(-_log_odds(states)))).alias("drop_probability"))
