"""The key filter and the latest-price rows that runs read instead of the log."""

import datetime as dt

from pyspark.sql import functions as F

from pricetrail import schemas
from pricetrail.operators.membership import maybe_in
from pricetrail.operators.prices import latest_prices
from pricetrail.plans.ingest import ingest_observations
from pricetrail.plans.store import ListingStore
from pricetrail.session import fresh_dir
from pricetrail.sources import read_known_listings, read_known_prices, read_sightings


def test_filter_keeps_all_keys_and_few_others(spark):
    rows = spark.range(200_000).withColumn("url", F.concat(F.lit("u"), F.col("id").cast("string")))
    kept = maybe_in(rows, rows.where("id % 50 = 0").unionByName(rows.limit(1)), "url")
    assert kept.columns == rows.columns
    assert kept.where("id % 50 = 0").count() == 4000
    assert kept.count() <= 4020
    assert maybe_in(rows, rows.limit(0), "url").count() == 0


def test_latest_rows_agree_with_the_whole_log(spark, sf001):
    path = fresh_dir(spark, "latest")
    store = ListingStore(spark, path, base_listings=read_known_listings(spark, sf001),
                         base_prices=read_known_prices(spark, sf001))
    ingest_observations(read_sightings(spark, sf001), store)
    got, want = (latest_prices(df) for df in (store.latest(), store.prices()))
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0
    assert store.latest().count() < store.prices().count()


def test_next_run_compares_with_the_last_price_of_any_run(spark):
    """Made-up sightings of one listing over three runs, and one that returns to a stored price."""
    def seen(seq, url, price):
        day = dt.datetime(2024, 1, seq, 12)
        return (seq, day.date(), "s", "", "Kia Rio", "Kia", "Rio", 2018, 0, "", url, "", "", price, day)

    store = ListingStore(spark, fresh_dir(spark, "runs"))
    for rows in ([seen(1, "a", 10.0), seen(2, "b", 5.0)], [seen(3, "a", 9.0)],
                 [seen(4, "b", 5.0)], [seen(5, "a", 10.0), seen(6, "b", 5.0)]):
        ingest_observations(spark.createDataFrame(rows, schemas.SIGHTINGS), store)
    assert sorted((r.id, r.car_id, r.price) for r in store.prices().collect()) == [
        (1, 1, 10.0), (2, 2, 5.0), (3, 1, 9.0), (5, 1, 10.0)]
    assert store.listings().count() == 2


def test_compaction_keeps_content_and_readers(spark):
    """Made-up sightings in small runs, the last one redone; a reader starts before each compaction."""
    def run(day, price):
        at = dt.datetime(2024, 1, day, 12)
        rows = [(100 * day + k, at.date(), "s", "", "Kia Rio", "Kia", "Rio", 2018, 0, "", f"u{(day + k) % 7}", "", "",
                 price + k, at) for k in range(3)]
        ingest_observations(spark.createDataFrame(rows, schemas.SIGHTINGS), store)

    def content(df):
        return sorted(map(tuple, df.collect()))

    store = ListingStore(spark, fresh_dir(spark, "small-runs"))
    for day in range(1, 7):
        run(day, 10.0 * day)
    run(6, 5.0)
    store.table("listings").count()
    before = {name: content(store.table(name)) for name in ("listings", "price_history", "latest")}
    reader, n_files = store.prices(), len(store.files("price_history"))
    store.compact()
    assert n_files >= 6 and len(store.files("price_history")) == len(store.files("listings")) == 1
    assert content(reader) == before["price_history"]
    assert {name: content(store.table(name)) for name in before} == before
    reader = store.listings()
    store.compact()
    assert content(reader) == content(store.listings()) == before["listings"]
    run(7, 1.0)
    assert store.prices().count() == len(before["price_history"]) + 3
