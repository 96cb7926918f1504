"""Ingest semantics on a small hand-made scenario with known answers."""

import datetime as dt

from pyspark.sql import functions as F

from pricetrail import schemas
from pricetrail.functions import make_of, model_of
from pricetrail.operators import analytics as A
from pricetrail.operators import history as H

# Made-up observations for the test: seq, date, site, url, title, year,
# price and the status each one must get.
ROWS = """1,2024-03-01,site_a,u1,Toyota Hilux,2018,20000,new
2,2024-03-01,site_a,u2,Toyota Hilux,2018,22000,new
3,2024-03-01,site_b,u3,Kia Rio,2020,0,new
4,2024-03-01,site_b,u4,Land Rover Defender,2015,40000,new
5,2024-03-01,site_a,u5,Kia Rio,2020,10000,new
6,2024-03-02,site_a,u1,Toyota Hilux,2018,20000,unchanged
7,2024-03-02,site_b,u4,Land Rover Defender 110,2016,36000,updated
8,2024-03-05,site_a,u5,Kia Rio,2020,11000,updated
9,2024-03-09,site_b,u3,Kia Rio,2020,12000,updated
10,2024-03-10,site_a,u1,Toyota Hilux,2018,19000,updated
11,2024-03-10,site_a,u1,Toyota Hilux,2018,18000,updated
12,2024-03-10,site_a,u5,Kia Rio,2020,10000,updated
13,2024-03-10,site_b,u6,Chevrolet,0,5000,new"""


def scenario(spark):
    data, status = [], {}
    for line in ROWS.splitlines():
        s, d, w, u, t, y, p, st = line.split(",")
        data.append((int(s), dt.date.fromisoformat(d), w, "", t, None, None, int(y), 0, "",
                     u, "Unknown", "", float(p)))
        status[int(s)] = st
    df = spark.createDataFrame(data, schemas.OBSERVATIONS)
    df = df.withColumn("make", make_of(F.col("title"))).withColumn("model", model_of(F.col("title")))
    # A re-delivered copy of one row must count once.
    return df.unionByName(df.where("seq = 7")), status


def test_statuses_and_tables(spark):
    obs, status = scenario(spark)
    for n in (1, 3, 8):
        c = H.classify(obs, n_partitions=n)
        got = {r.seq: r.status for r in c.collect()}
        assert got == status
        listings, history = H.new_listing_rows(c), H.price_log_rows(c)
        assert sorted(r.id for r in listings.collect()) == [1, 2, 3, 4, 5, 13]
        assert listings.where("url = 'u4'").first().year == 2015
        assert history.count() == 12


def test_reports_on_scenario(spark):
    obs, _ = scenario(spark)
    c = H.classify(obs)
    listings, history = H.new_listing_rows(c), H.price_log_rows(c)
    ch = A.price_changes(listings, history, "2024-03-10", 1).collect()
    assert [r.url for r in ch] == ["u3", "u1", "u5"]
    assert ch[0].price_change_percent is None
    assert [r.url for r in A.price_changes(listings, history, None, None).collect()] == \
        ["u3", "u1", "u4", "u5"]
    assert [r.url for r in A.top_price_drops(listings, history).collect()] == ["u1", "u4", "u5"]
    top = [(r.make, r["count"]) for r in A.top_makes(listings).collect()]
    assert top == [("Kia", 2), ("Toyota", 2), ("Chevrolet", 1), ("Land", 1)]
    avg = [tuple(r) for r in A.average_prices(A.current_listings(listings, history)).collect()]
    assert avg == [("Chevrolet", "", 0, 5000.0, 5000.0, 5000.0, 1),
                   ("Kia", "Rio", 2020, 11000.0, 10000.0, 12000.0, 2),
                   ("Land", "Rover Defender", 2015, 36000.0, 36000.0, 36000.0, 1),
                   ("Toyota", "Hilux", 2018, 20000.0, 18000.0, 22000.0, 2)]
    only_model = A.average_prices(A.current_listings(listings, history, model="Rio")).count()
    assert only_model == 4
    runs = {r.website: (r.new_listings, r.updated_prices) for r in H.run_counts(c).collect()}
    assert runs == {"site_a": (3, 4), "site_b": (3, 2), None: (6, 6)}


def test_hot_key_split_across_partitions(spark):
    """One URL holding most rows gives the same answer however it is split."""
    rows = [(i, dt.date(2024, 1, 1 + i // 50), "s", "", "A B", "A", "B", 2020, 0, "",
             "hot" if i % 4 else f"u{i}", "Unknown", "", float(1000 + (i * 7919) % 5 * 100))
            for i in range(400)]
    obs = spark.createDataFrame(rows, schemas.OBSERVATIONS)
    want = None
    for n in (1, 2, 7, 16):
        got = sorted((r.seq, r.status, r.previous_price, r.car_id)
                     for r in H.classify(obs, n_partitions=n).collect())
        want = want or got
        assert got == want
    hot = [r for r in want if r[3] == 1]
    assert hot[0][1] == "new" and all(r[1] != "new" for r in hot[1:])
