"""Adverts, saved searches and selling times against brute-force SQL and by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricetrail.operators.adverts import duplicate_listings, time_on_market
from pricetrail.operators.searches import saved_search_digest
from pricetrail.operators.sequence import running_sums
from pricetrail.plans import adverts
from pricetrail.plans.sightings import tracked_store
from pricetrail.session import fresh_dir
from pricetrail.sources import read_sightings
from tests.oracle import assert_same_rows

CASES = [("time_on_market", adverts.TIME_ON_MARKET_SQL),
         ("saved_search_digest", adverts.SAVED_SEARCH_DIGEST_SQL),
         ("merge_duplicate_adverts", adverts.MERGE_DUPLICATE_ADVERTS_SQL)]
ALERTS = "seq long, url string, car_id long, alert string, make string, model string, year int, price double"


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, scale, name, sql):
    root = request.getfixturevalue(scale)
    assert assert_same_rows(getattr(adverts, name)(spark, root), sql, root) > 0


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_merged_store_has_one_listing_and_log_per_advert(spark, request, scale):
    root = request.getfixturevalue(scale)
    tracked = tracked_store(spark, root)
    merged = adverts.merged_store(spark, tracked, read_sightings(spark, root), fresh_dir(spark, "merged"))
    assert_same_rows(merged.prices(), adverts.MERGED_PRICE_LOG_SQL, root)
    removed, listings = adverts.read_duplicates(spark, merged), merged.listings()
    assert listings.count() == tracked.listings().count() - removed.count()
    assert duplicate_listings(listings).count() == 0
    assert merged.prices().join(listings.select(F.col("id").alias("car_id")), "car_id", "left_anti").count() == 0


def test_running_sums_split_a_hot_key(spark):
    rows = [("hot", i // 3, i) for i in range(400)] + [("b", 1, 5), ("b", 0, 2), (None, 1, 1)]
    got = running_sums(spark.createDataFrame(rows, "k string, at int, v long"), ["k"], ["at", "v"], ["v"], 6)
    want = {(k, v): sum(w for j, b, w in rows if j == k and (b, w) <= (at, v)) for k, at, v in rows if k}
    assert {(r.k, r.v): r.sum_v for r in got.collect() if r.k} == want


def test_searches_leave_out_their_own_car(spark):
    searches = [(1, "Kia", "Rio", 2018, 9000.0), (2, "Kia", "Rio", 2019, 5000.0), (3, "Kia", None, 2018, 9e9),
                (4, "Kia", "Rio", 0, 9e9), (5, "Fiat", "Uno", 2000, 9e9)]
    alerts = [(10, "own", 1, "price_drop", "Kia", "Rio", 2018, 4000.0),
              (11, "b", 7, "new_listing", "Kia", "Rio", 2018, 8000.0),
              (12, "b", 7, "price_drop", "Kia", "Rio", 2020, 8000.0),
              (13, "c", 8, "new_listing", "Kia", "Rio", 2017, 10.0),
              (14, "d", 9, "new_listing", "Kia", "Rio", 2019, 9000.0),
              (15, "e", 9, "price_drop", "Kia", "Rio", 2019, 0.0), (16, "f", 6, "new_listing", None, None, 2019, 1.0)]
    got = saved_search_digest(
        spark.createDataFrame(searches, "id long, make string, model string, year int, price double"),
        spark.createDataFrame(alerts, ALERTS))
    assert [tuple(r) for r in got.collect()] == [(1, 2, 1, 2, 11, "b", 8000.0)]


def seen(url, *days, make="Kia"):
    return [(url, dt.date(2024, 6, 1) + dt.timedelta(day), day, make) for day in days]


def test_open_adverts_count_until_their_last_day(spark):
    """Durations 2, 4 and 4 (withdrawn) and 4 (open); one Fiat, still open."""
    rows = (seen("a", 0, 2) + seen("b?x=1", 0) + seen("b", 4, make="Fiat") + seen("c", 5, 9) + seen("d", 26, 30)
            + seen("old?utm=2", 0, 3) + seen("e", 20, make="Fiat") + seen("f", 1, make=None))
    observations = spark.createDataFrame(rows, "url string, observed_on date, seq long, make string")
    listings = spark.createDataFrame([("old",)], "url string")
    assert {tuple(r) for r in time_on_market(observations, listings).collect()} == {
        ("Kia", 4, 3, 4), ("Fiat", 1, 0, None), (None, 1, 1, 0)}
    assert time_on_market(observations.limit(0), listings).count() == 0
