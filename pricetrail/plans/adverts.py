"""Jobs on adverts and on the people who look for them.

Each job takes a session and the folder holding ``sightings``,
``known_listings`` and ``known_prices``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.operators import adverts as V
from pricetrail.operators import coming_drops as D
from pricetrail.operators import history as H
from pricetrail.operators import repairs as R
from pricetrail.operators.analytics import current_listings
from pricetrail.operators.searches import saved_search_digest as digest_searches
from pricetrail.plans.ingest import flag_late
from pricetrail.plans.sightings import (CLASSIFIED_SQL, NEW_LISTINGS_SQL, PRICE_HISTORY_LOG_SQL,
                                        TRACKED_SQL, tracked_store)
from pricetrail.plans.store import ListingStore
from pricetrail.session import ensure_checkpoint_dir, fresh_dir
from pricetrail.sources import read_known_listings, read_known_prices, read_sightings


def time_on_market(spark: SparkSession, root: str, quiet_days: int = 14) -> DataFrame:
    """Median days that new adverts stay up, per make."""
    return V.time_on_market(read_sightings(spark, root), read_known_listings(spark, root), quiet_days)


def saved_search_digest(spark: SparkSession, root: str) -> DataFrame:
    """Alerts for people who look for a car like a stored one, at most as dear.

    Every stored listing with a known year and price stands for one search.
    """
    listings, history = read_known_listings(spark, root), read_known_prices(spark, root)
    classified = H.classify(read_sightings(spark, root), listings, history,
                            columns=[*H.KEYS, "make", "model", "year"])
    return digest_searches(current_listings(listings, history),
                           H.listing_alerts(classified, extra=["make", "model", "year"]))


def coming_price_drops(spark: SparkSession, root: str) -> DataFrame:
    """Adverts seen lately, with the chance that waiting two weeks pays."""
    return D.coming_price_drops(read_sightings(spark, root))


def merge_duplicate_adverts(spark: SparkSession, root: str) -> DataFrame:
    """Merge the tracked listings of one advert; returns the listings removed."""
    merged = merged_store(spark, tracked_store(spark, root), read_sightings(spark, root),
                          fresh_dir(spark, "merged"))
    return read_duplicates(spark, merged)


def merged_store(spark: SparkSession, store: ListingStore, sightings: DataFrame,
                 out: str) -> ListingStore:
    """A copy of ``store`` under ``out`` with one listing and log per advert.

    ``sightings`` are those that the store took in after its base tables. The
    copy has no base tables; its single batch has the number of the last run,
    so later runs go on from there.
    """
    merged = ListingStore(spark, out)
    V.duplicate_listings(store.listings()).write.parquet(f"{out}/duplicates")
    duplicates = read_duplicates(spark, merged)
    listings = store.listings().join(duplicates.select("id"), "id", "left_anti")
    accepted = flag_late(sightings).where(~F.col("is_late"))
    prices = V.merged_price_log(accepted, listings, store.base["price_history"], duplicates)
    _commit_whole(store, merged, listings, prices)
    return merged


def _commit_whole(store: ListingStore, copy: ListingStore, listings: DataFrame, prices: DataFrame) -> None:
    """Write whole tables as the only batch of ``copy``, numbered as the last run of ``store``."""
    run = store.runs().agg(
        F.coalesce(F.max("batch_id"), F.lit(0)).alias("batch_id"), F.max("batch_date").alias("batch_date"),
        *[F.sum(c).alias(c) for c in ("rows_in", "late_rows", "new_listings", "updated_prices",
                                      "rejected_cards")], F.max("max_seq").alias("max_seq"))
    batch = F.lit(run.first()["batch_id"]).alias("batch_id")
    copy.commit(listings.select("*", batch), prices.select("*", batch), None, run)


def read_duplicates(spark: SparkSession, merged: ListingStore) -> DataFrame:
    """The listings that a merged store left out, with the ones kept for them."""
    return spark.read.schema("id long, url string, kept_id long, kept_url string").parquet(
        f"{merged.root}/duplicates")


def repair_late_sightings(spark: SparkSession, root: str) -> DataFrame:
    """Splice late sightings into the tracked store; returns the corrections of its log."""
    repaired = repaired_store(spark, tracked_store(spark, root), read_sightings(spark, root),
                              fresh_dir(spark, "repaired"))
    return read_corrections(spark, repaired)


def repaired_store(spark: SparkSession, store: ListingStore, sightings: DataFrame,
                   out: str) -> ListingStore:
    """A copy of ``store`` under ``out`` as if no sighting had come late.

    ``sightings`` are all that landed after its base tables, late ones included.
    Like a merged store, the copy has no base tables and takes later runs.
    """
    repaired = ListingStore(spark, out)
    base = store.base["listings"], store.base["price_history"]
    late = flag_late(sightings).where("is_late")
    ensure_checkpoint_dir(spark)
    touched = R.touched_observations(sightings, late).checkpoint()
    classified = H.classify(touched, *base, columns=H.KEYS).checkpoint()
    logged = store.table("price_history", include_base=False)
    R.log_corrections(classified, store.listings(), logged).write.parquet(f"{out}/corrections")
    _commit_whole(store, repaired,
                  R.corrected_listings(store.listings(), H.new_listings(touched, base[0])),
                  R.corrected_log(store.prices(), read_corrections(spark, repaired)))
    return repaired


def read_corrections(spark: SparkSession, repaired: ListingStore) -> DataFrame:
    """The log rows that a repaired store added, changed or withdrew."""
    return spark.read.schema("id long, action string, car_id long, price double, date date").parquet(
        f"{repaired.root}/corrections")


# Reference SQL (DuckDB dialect): every search is compared with every alert, and
# every duration with every advert.
TIME_ON_MARKET_SQL = """WITH seen AS (
    SELECT split_part(url, '?', 1) AS advert, min(observed_on) AS first, max(observed_on) AS last
    FROM sightings GROUP BY 1),
firsts AS (SELECT split_part(url, '?', 1) AS advert, make, row_number() OVER (
               PARTITION BY split_part(url, '?', 1) ORDER BY observed_on, seq) AS n FROM sightings),
adverts AS (SELECT f.make, s.last - s.first AS days,
                   (SELECT max(observed_on) FROM sightings) - s.last > 14 AS withdrawn
            FROM seen s JOIN firsts f ON f.advert = s.advert AND f.n = 1
            WHERE s.advert NOT IN (SELECT split_part(url, '?', 1) FROM known_listings)),
steps AS (SELECT d.make, d.days,
                 1 - count(*) FILTER (WHERE a.days = d.days AND a.withdrawn) / count(*) AS kept
          FROM (SELECT DISTINCT make, days FROM adverts) d
          JOIN adverts a ON a.make IS NOT DISTINCT FROM d.make AND a.days >= d.days GROUP BY ALL),
survival AS (SELECT make, days, product(kept) OVER (PARTITION BY make ORDER BY days) AS s FROM steps),
medians AS (SELECT make, min(days) FILTER (WHERE s <= 0.5 + 1e-9) AS median_days FROM survival GROUP BY make)
SELECT a.make, count(*) AS adverts, count(*) FILTER (WHERE withdrawn) AS withdrawn,
       any_value(m.median_days) AS median_days
FROM adverts a JOIN medians m ON a.make IS NOT DISTINCT FROM m.make GROUP BY a.make"""

SAVED_SEARCH_DIGEST_SQL = CLASSIFIED_SQL + """,
searches AS (SELECT l.id AS search_id, l.make, l.model, l.year, t.price
             FROM known_listings l JOIN latest t ON t.car_id = l.id WHERE t.price > 0 AND l.year > 0),
alerts AS (SELECT * FROM classified
           WHERE price > 0 AND (status = 'new' OR (status = 'updated' AND price < previous_price)))
SELECT search_id, count(*) FILTER (WHERE status = 'new') AS new_listings,
       count(*) FILTER (WHERE status = 'updated') AS price_drops, count(DISTINCT car_id) AS cars,
       arg_min(seq, (a.price, seq)) AS best_seq, arg_min(url, (a.price, seq)) AS best_url,
       min(a.price) AS best_price
FROM searches s JOIN alerts a ON a.make = s.make AND a.model = s.model AND a.year >= s.year
     AND a.price <= s.price AND a.car_id <> search_id
GROUP BY search_id"""

MERGE_DUPLICATE_ADVERTS_SQL = TRACKED_SQL + """,
kept AS (SELECT split_part(url, '?', 1) AS advert, min(id) AS kept_id FROM t_listings GROUP BY 1)
SELECT l.id, l.url, k.kept_id, m.url AS kept_url
FROM t_listings l JOIN kept k ON split_part(l.url, '?', 1) = k.advert JOIN t_listings m ON m.id = k.kept_id
WHERE l.id <> k.kept_id"""

MERGED_PRICE_LOG_SQL = TRACKED_SQL + """,
kept AS (SELECT split_part(url, '?', 1) AS advert, min(id) AS car_id FROM t_listings GROUP BY 1),
stored AS (SELECT p.id, k.car_id, p.price, p.date FROM known_prices p JOIN known_listings l ON l.id = p.car_id
           JOIN kept k ON k.advert = split_part(l.url, '?', 1)),
steps AS (SELECT id, car_id, price, date, true AS logged FROM stored UNION ALL
          SELECT seq, k.car_id, price, observed_on, false
          FROM (SELECT DISTINCT seq, url, price, observed_on FROM accepted) a
          JOIN kept k ON k.advert = split_part(a.url, '?', 1))
SELECT id, car_id, price, date FROM (
    SELECT *, lag(price) OVER (PARTITION BY car_id ORDER BY NOT logged, date, id) AS before FROM steps)
WHERE logged OR price IS DISTINCT FROM before"""

REPAIR_LATE_SIGHTINGS_SQL = f"""WITH tracked AS ({TRACKED_SQL}
    SELECT seq AS id, car_id, price, observed_on AS date FROM classified WHERE status <> 'unchanged'),
repaired AS ({PRICE_HISTORY_LOG_SQL})
SELECT id, CASE WHEN t.car_id IS NULL THEN 'add' WHEN r.car_id IS NULL THEN 'withdraw' ELSE 'change' END AS action,
       coalesce(r.car_id, t.car_id) AS car_id, coalesce(r.price, t.price) AS price, coalesce(r.date, t.date) AS date
FROM tracked t FULL JOIN repaired r USING (id) WHERE t.car_id IS DISTINCT FROM r.car_id"""

REPAIRED_PRICE_LOG_SQL = f"""SELECT id, car_id, price, date FROM known_prices
UNION ALL SELECT * FROM ({PRICE_HISTORY_LOG_SQL})"""

REPAIRED_LISTINGS_SQL = f"""SELECT id, url, first_seen FROM known_listings
UNION ALL SELECT id, url, first_seen FROM ({NEW_LISTINGS_SQL})"""
