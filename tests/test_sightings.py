"""Sightings jobs against their reference SQL on shared scales."""

import pytest

from pricetrail.plans import sightings
from tests.oracle import assert_same_rows, duckdb_frame

CASES = [
    ("classify_observations", sightings.CLASSIFY_OBSERVATIONS_SQL, False),
    ("new_listings", sightings.NEW_LISTINGS_SQL, False),
    ("price_history_log", sightings.PRICE_HISTORY_LOG_SQL, False),
    ("run_counts", sightings.RUN_COUNTS_SQL, False),
    ("daily_digest", sightings.DAILY_DIGEST_SQL, False),
    ("listing_alerts", sightings.LISTING_ALERTS_SQL, False),
    ("late_sightings", sightings.LATE_SIGHTINGS_SQL, False),
    ("observation_ingest", sightings.OBSERVATION_INGEST_SQL, False),
    ("listing_activity", sightings.LISTING_ACTIVITY_SQL, False),
    ("tracked_average_prices", sightings.TRACKED_AVERAGE_PRICES_SQL, True),
    ("tracked_top_makes", sightings.TRACKED_TOP_MAKES_SQL, True),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, scale, name, sql, ordered):
    root = request.getfixturevalue(scale)
    df = getattr(sightings, name)(spark, root)
    assert_same_rows(df, sql, root, ordered=ordered)


def test_distinct_listings_within_bounds(spark, odd):
    got = sightings.approx_daily_distinct_listings(spark, odd).toPandas()
    got["observed_on"] = got["observed_on"].astype(str)
    want = duckdb_frame("""
        SELECT observed_on, website, count(DISTINCT url) AS exact, count(DISTINCT seq) AS n
        FROM sightings GROUP BY 1, 2""", odd)
    want["observed_on"] = want["observed_on"].astype(str).str[:10]
    merged = got.merge(want, on=["observed_on", "website"])
    assert len(merged) == len(want) == len(got)
    assert (merged["sightings"] == merged["n"]).all()
    small = merged[merged["exact"] < 20]
    assert (small["distinct_urls"] == small["exact"]).all()
    rel = (merged["distinct_urls"] - merged["exact"]).abs() / merged["exact"]
    assert (rel <= 0.05).all()


def test_append_store_batch_counts(spark, sf001):
    got = {r["table_name"]: r["rows"] for r in sightings.append_store_batch(spark, sf001).collect()}
    base = duckdb_frame("""SELECT (SELECT count(*) FROM known_listings) AS l,
                                  (SELECT count(*) FROM known_prices) AS p""", sf001)
    new = duckdb_frame(sightings.NEW_LISTINGS_SQL, sf001)
    log = duckdb_frame(sightings.PRICE_HISTORY_LOG_SQL, sf001)
    assert got == {"listings": int(base.l[0]) + len(new),
                   "price_history": int(base.p[0]) + len(log)}
