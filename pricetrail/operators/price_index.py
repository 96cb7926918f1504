"""A price index per make that follows the same cars from week to week.

The mean price of a make moves when other cars come on offer. The index instead
fits ``ln(price) = listing effect + week effect`` by least squares, so only
listings priced in several weeks move it.

The listing effects are eliminated: a listing priced in n weeks adds its
logarithms less their mean to the right-hand sides of those weeks, and 1/n to
each pair of them. These sums combine before the shuffle, and what is left of a
make is a system with one unknown per week, whatever its number of listings.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.operators.history import ORDER


def weekly_prices(observations: DataFrame) -> DataFrame:
    """``make`` and ``weeks``, an array of (week_start, log_price), per url.

    A url has the make of its first observation. Weeks whose last price is
    unknown or 0 are left out.
    """
    when = F.struct(*ORDER)
    weeks = observations.where("url is not null and observed_on is not null").groupBy(
        "url", F.date_trunc("week", "observed_on").cast("date").alias("week_start")).agg(
        F.max_by("price", when).alias("price"),
        F.min(F.struct(*ORDER, "make")).alias("first"))
    known = (F.col("price") > 0) & (F.col("price") < float("inf"))  # NaN is greater
    priced = F.when(known, F.struct("week_start", F.ln("price").alias("log_price")))
    return (weeks.groupBy("url").agg(F.min("first").alias("first"), F.collect_list(priced).alias("weeks"))
            .where(F.size("weeks") > 0).select("first.make", "weeks"))


def solve_weeks(sums: pd.DataFrame) -> pd.DataFrame:
    """The index of one make from its sums per pair of weeks.

    Rows with ``week_start`` = ``other_week`` hold a week's right-hand side and
    number of listings, and every row the weight that links its two weeks.
    """
    own = sums[sums["week_start"] == sums["other_week"]].sort_values("week_start")
    weeks = own["week_start"].to_numpy()
    links = np.zeros((len(weeks), len(weeks)))
    links[np.searchsorted(weeks, sums["week_start"]), np.searchsorted(weeks, sums["other_week"])] = sums["weight"]
    np.fill_diagonal(links, 0)

    base = np.arange(len(weeks))
    while True:
        reached = np.minimum(base, np.where(links > 0, base, len(weeks)).min(axis=1))
        if (reached == base).all():
            break
        base = reached
    system = np.diag(links.sum(axis=1)) - links
    free = np.flatnonzero(base != np.arange(len(weeks)))
    effects = np.zeros(len(weeks))
    if len(free):
        effects[free] = np.linalg.solve(system[np.ix_(free, free)], own["excess"].to_numpy()[free])
    return pd.DataFrame({"make": own["make"].to_numpy(), "week_start": weeks, "base_week": weeks[base],
                         "price_index": 100 * np.exp(effects), "listings": own["listings"].to_numpy()})


def make_price_index(observations: DataFrame) -> DataFrame:
    """Weekly price index per make, 100 in ``base_week``.

    ``base_week`` is the earliest week that listings priced in both, or a chain
    of such weeks, link to this one. ``listings`` counts those priced in the week.
    NULL and '' are makes of their own.

    Columns: make, week_start, base_week, price_index, listings.
    """
    mean = F.aggregate("weeks", F.lit(0.0), lambda total, w: total + w["log_price"]) / F.size("weeks")
    sums = (weekly_prices(observations)
            .select("make", "weeks", mean.alias("mean"), F.explode("weeks").alias("week"))
            .select("make", "week", "mean", (1 / F.size("weeks")).alias("weight"),
                    F.explode("weeks.week_start").alias("other_week"))
            .groupBy("make", "week.week_start", "other_week").agg(
                F.sum("weight").alias("weight"), F.sum(F.col("week.log_price") - F.col("mean")).alias("excess"),
                F.count(F.lit(1)).alias("listings")))
    return sums.groupBy("make").applyInPandas(
        solve_weeks, "make string, week_start date, base_week date, price_index double, listings long")
