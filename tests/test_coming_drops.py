"""Coming price drops: held-out ranking, later prices and small tables."""

import datetime as dt
import os

from pyspark.sql import functions as F

from pricetrail.operators.coming_drops import coming_price_drops
from pricetrail.sources import read_sightings
from tests.conftest import data_root

COLUMNS = "seq long, url string, observed_on date, price double"


def test_adverts_that_dropped_rank_higher(spark):
    sightings = read_sightings(spark, os.path.join(data_root(), "sf0.1"))
    found = coming_price_drops(sightings)
    cutoff = sightings.where("price > 0").agg(F.date_sub(F.max("observed_on"), 14)).first()[0]
    after = (sightings.where((F.col("observed_on") > F.lit(cutoff)) & (F.col("price") > 0))
             .groupBy("url").agg(F.max_by("price", F.struct("observed_on", "seq")).alias("later")))
    rows = found.join(after, "url").select("drop_probability", (F.col("later") < F.col("last_price")).alias("fell"))
    rows = rows.toPandas()
    fell = rows["fell"].sum()
    assert fell >= 50 and rows["drop_probability"].between(0, 1).all()
    ranks = rows["drop_probability"].rank()[rows["fell"]].sum()
    assert (ranks - fell * (fell + 1) / 2) / (fell * (len(rows) - fell)) >= 0.65


def test_only_prices_up_to_the_cutoff_count(spark, sf01):
    sightings = read_sightings(spark, sf01)
    cutoff = sightings.where("price > 0").agg(F.date_sub(F.max("observed_on"), 14)).first()[0]
    changed = sightings.withColumn("price", F.when(
        (F.col("observed_on") > F.lit(cutoff)) & (F.col("price") > 0), F.col("price") * 3 + 1).otherwise(F.col("price")))
    expected = sorted(map(tuple, coming_price_drops(sightings).collect()))
    assert sorted(map(tuple, coming_price_drops(changed.union(changed)).collect())) == expected


def test_window_and_odd_rows(spark):
    day = dt.date(2024, 6, 30)
    rows = [(1, "a", day - dt.timedelta(14), 900.0), (2, "a", day - dt.timedelta(14), 800.0),
            (3, "b", day - dt.timedelta(27), 500.0), (4, "c", day - dt.timedelta(28), 500.0),
            (5, "d", day - dt.timedelta(13), 500.0), (6, "e", day, 100.0), (7, "b", day - dt.timedelta(20), 0.0),
            (8, None, day, 5.0), (9, "f", None, 5.0), (10, "g", day - dt.timedelta(15), None)]
    found = coming_price_drops(spark.createDataFrame(rows, COLUMNS)).collect()
    assert sorted((r.url, r.last_price) for r in found) == [("a", 800.0), ("b", 500.0)]
    assert coming_price_drops(spark.createDataFrame([], COLUMNS)).count() == 0
