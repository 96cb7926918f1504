"""Jobs over landed sightings and the stored catalogue they update.

Each job takes a session and the folder holding ``sightings``,
``known_listings`` and ``known_prices``. Jobs that write (ingest runs, the
tracked store, reports) write under a fresh folder of the shared work
folder and return what they wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.functions import utc_date
from pricetrail.operators import analytics as A
from pricetrail.operators import history as H
from pricetrail.operators import price_index
from pricetrail.operators.sequence import with_previous
from pricetrail.plans import ingest as I
from pricetrail.plans.report import publish_report, read_report
from pricetrail.plans.store import ListingStore
from pricetrail.plans.tracking import build_tracked_store
from pricetrail.session import ensure_checkpoint_dir, fresh_dir
from pricetrail.sources import (read_known_listings, read_known_prices,
                                read_sightings)


def _classified(spark: SparkSession, root: str, *extra: str) -> DataFrame:
    return H.classify(read_sightings(spark, root), read_known_listings(spark, root),
                      read_known_prices(spark, root), columns=[*H.KEYS, *extra])


def classify_observations(spark: SparkSession, root: str) -> DataFrame:
    return H.classification(_classified(spark, root))


def new_listings(spark: SparkSession, root: str) -> DataFrame:
    return H.new_listings(read_sightings(spark, root), read_known_listings(spark, root))


def price_history_log(spark: SparkSession, root: str) -> DataFrame:
    return H.price_log_rows(_classified(spark, root))


def run_counts(spark: SparkSession, root: str) -> DataFrame:
    return H.run_counts(_classified(spark, root, "website"))


def daily_digest(spark: SparkSession, root: str) -> DataFrame:
    return H.daily_digest(_classified(spark, root))


def listing_alerts(spark: SparkSession, root: str) -> DataFrame:
    return H.listing_alerts(_classified(spark, root))


def late_sightings(spark: SparkSession, root: str) -> DataFrame:
    return I.late_sightings(read_sightings(spark, root))


def _known_store(spark: SparkSession, root: str, label: str) -> ListingStore:
    return ListingStore(spark, fresh_dir(spark, label),
                        base_listings=read_known_listings(spark, root),
                        base_prices=read_known_prices(spark, root))


def observation_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest every landing day as one run; returns the run rows."""
    store = _known_store(spark, root, "ingest")
    return I.ingest_observations(read_sightings(spark, root), store)


def compact_store(spark: SparkSession, root: str) -> DataFrame:
    """Merge the files of a store that took one run per landing day.

    The last run is ingested twice, as after a failure, so the store also holds
    a replaced attempt.

    Columns: table_name, rows, files_before, files_after.
    """
    store, sightings = _known_store(spark, root, "compact"), read_sightings(spark, root)
    I.ingest_observations(sightings, store, apart=True)
    last = store.runs().agg(F.max("batch_id")).first()[0]
    if last is not None:
        again = sightings.where(I.batch_id_of(utc_date(F.col("landed_at"))) == last)
        I.ingest_observations(again, store, first_batch=last, apart=True)
    tables = ("listings", "price_history")
    before = {name: len(store.files(name)) for name in tables}
    store.compact()
    return spark.createDataFrame(
        [(name, store.table(name).count(), before[name], len(store.files(name))) for name in tables],
        "table_name string, rows long, files_before long, files_after long")


def append_store_batch(spark: SparkSession, root: str, batch_id: int = 1) -> DataFrame:
    """Append the catalogue rows and price rows of all sightings as one batch.

    Columns: table_name, rows (after the append).
    """
    store = _known_store(spark, root, "append")
    classified = H.classify(read_sightings(spark, root), store.listings(batch_id),
                            store.latest(batch_id))
    append_batch(store, classified, batch_id)
    return store_counts(store)


def append_batch(store: ListingStore, classified: DataFrame, batch_id: int) -> None:
    """Write one classified batch: listings, price rows, then its run row."""
    ensure_checkpoint_dir(classified.sparkSession)
    classified = classified.checkpoint(eager=True)
    bid = F.lit(batch_id).cast("bigint").alias("batch_id")
    listings = H.new_listing_rows(classified).select("*", bid)
    prices = H.price_log_rows(classified).select("*", bid)
    run = classified.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.col("status") == "new").alias("new_listings"),
        F.count_if(F.col("status") == "updated").alias("updated_prices"),
        F.max("seq").alias("max_seq")).select(
        bid, F.lit(None).cast("date").alias("batch_date"), "rows_in",
        F.lit(0).alias("late_rows"), "new_listings", "updated_prices",
        F.lit(0).alias("rejected_cards"), "max_seq")
    store.commit(listings, prices, None, run)


def store_counts(store: ListingStore) -> DataFrame:
    """Rows of each stored table, as (table_name, rows)."""
    listings = store.listings().agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("listings").alias("table_name"), "rows")
    prices = store.prices().agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("price_history").alias("table_name"), "rows")
    return listings.unionByName(prices)


def listing_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per-URL activity: first and last sighting, counts and price moves."""
    obs = read_sightings(spark, root).select("url", "observed_on", "seq", "price")
    seqd = with_previous(obs, "url", ["observed_on", "seq"], ["price"], ["seq"], "seq")
    return (seqd.groupBy("url").agg(
        F.min("observed_on").alias("first_seen_on"),
        F.max("observed_on").alias("last_seen_on"),
        F.count(F.lit(1)).alias("sightings"),
        F.count_distinct("observed_on").alias("days_seen"),
        F.min(F.struct("observed_on", "seq", "price")).alias("_a"),
        F.max(F.struct("observed_on", "seq", "price")).alias("_z"),
        F.count_if(F.col("prev_price").isNotNull()
                   & (F.col("price") != F.col("prev_price"))).alias("price_changes"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"))
        .select("url", "first_seen_on", "last_seen_on", "sightings", "days_seen",
                F.col("_a.price").alias("first_price"),
                F.col("_z.price").alias("last_price"),
                "price_changes", "min_price", "max_price"))


def approx_daily_distinct_listings(spark: SparkSession, root: str,
                                   lg_config_k: int = 15) -> DataFrame:
    """Distinct URLs per day and site from a mergeable HLL sketch.

    The sketch keeps exact coupons while a group is small, so small counts
    come out exact; larger ones carry about 0.6% relative error at the
    default size. ``sightings`` is the exact observation count.
    """
    s = read_sightings(spark, root)
    return (s.groupBy("observed_on", "website").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("url", lg_config_k)).alias("distinct_urls"),
        F.count_distinct("seq").alias("sightings")))


def tracked_store(spark: SparkSession, root: str) -> ListingStore:
    """Known tables plus every accepted sighting, written to a fresh store."""
    return build_tracked_store(spark, read_sightings(spark, root),
                               read_known_listings(spark, root),
                               read_known_prices(spark, root),
                               fresh_dir(spark, "tracked"))


def tracked_average_prices(spark: SparkSession, root: str) -> DataFrame:
    store = tracked_store(spark, root)
    return A.average_prices(A.current_listings(store.listings(), store.prices()))


def tracked_price_changes(spark: SparkSession, root: str, as_of: str = "2024-06-30",
                          days: int | None = 1) -> DataFrame:
    store = tracked_store(spark, root)
    return A.price_changes(store.listings(), store.prices(), as_of=as_of, days=days)


def tracked_top_price_drops(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    store = tracked_store(spark, root)
    return A.top_price_drops(store.listings(), store.prices(), k=k)


def tracked_top_makes(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    store = tracked_store(spark, root)
    return A.top_makes(store.listings(), k)


def tracked_deals(spark: SparkSession, root: str, discount: float = 0.1,
                  min_count: int = 3) -> DataFrame:
    store = tracked_store(spark, root)
    return A.find_deals(A.current_listings(store.listings(), store.prices()),
                        discount, min_count)


def tracked_market_trend(spark: SparkSession, root: str,
                         as_of: str = "2024-06-30") -> DataFrame:
    store = tracked_store(spark, root)
    return A.market_trend(store.listings(), store.prices(), as_of=as_of)


def price_drop_streaks(spark: SparkSession, root: str) -> DataFrame:
    store = tracked_store(spark, root)
    return A.price_drop_streaks(store.listings(), store.prices())


def segment_supply_trend(spark: SparkSession, root: str) -> DataFrame:
    return A.segment_supply_trend(read_sightings(spark, root))


def make_price_index(spark: SparkSession, root: str) -> DataFrame:
    return price_index.make_price_index(read_sightings(spark, root))


def tracked_market_report(spark: SparkSession, root: str) -> DataFrame:
    store = tracked_store(spark, root)
    out = fresh_dir(spark, "tracked-report")
    publish_report(spark, store.listings(), store.prices(), out)
    return read_report(spark, out, "summary")


# Reference SQL (DuckDB dialect). The classification is the plain
# window-per-URL formulation, which the range-split version must equal.
_OBS_COLS = ("seq, observed_on, website, listing_id, title, make, model, year, "
             "mileage, location, url, seller_type, features, price")

_LATE = """landed AS (SELECT *, CAST(landed_at AS DATE) AS batch_date FROM sightings),
day_max AS (SELECT batch_date, max(seq) AS day_max FROM landed GROUP BY batch_date),
prior AS (SELECT batch_date, max(day_max) OVER (ORDER BY batch_date
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM day_max),
flagged AS (SELECT l.*, coalesce(l.seq <= p.prior_max, false) AS is_late
            FROM landed l JOIN prior p USING (batch_date))"""


def _classified_sql(source: str) -> str:
    return f"""obs AS (SELECT DISTINCT {_OBS_COLS} FROM {source}),
latest AS (SELECT car_id, arg_max(price, (date, id)) AS price FROM known_prices GROUP BY car_id),
state AS (SELECT l.url, l.id AS stored_id, t.price AS stored_price
          FROM known_listings l LEFT JOIN latest t ON t.car_id = l.id),
seqd AS (SELECT o.*, lag(price) OVER w AS prev, row_number() OVER w AS rn,
                first_value(seq) OVER w AS first_seq
         FROM obs o WINDOW w AS (PARTITION BY url ORDER BY observed_on, seq)),
prevd AS (SELECT s.*, st.stored_id, coalesce(st.stored_id, s.first_seq) AS car_id,
                 CASE WHEN st.stored_id IS NULL AND rn = 1 THEN NULL
                      WHEN rn = 1 THEN st.stored_price ELSE prev END AS previous_price
          FROM seqd s LEFT JOIN state st USING (url)),
classified AS (SELECT *, CASE WHEN stored_id IS NULL AND rn = 1 THEN 'new'
                              WHEN price <> previous_price THEN 'updated'
                              ELSE 'unchanged' END AS status FROM prevd)"""


CLASSIFIED_SQL = "WITH " + _classified_sql("sightings")

CLASSIFY_OBSERVATIONS_SQL = CLASSIFIED_SQL + """
SELECT seq, url, car_id, status, price, previous_price FROM classified"""

NEW_LISTINGS_SQL = CLASSIFIED_SQL + """
SELECT seq AS id, listing_id, website, title, make, model, year, mileage, location, url,
       seller_type, features, observed_on AS first_seen
FROM classified WHERE status = 'new'"""

PRICE_HISTORY_LOG_SQL = CLASSIFIED_SQL + """
SELECT seq AS id, car_id, price, observed_on AS date FROM classified WHERE status <> 'unchanged'"""

RUN_COUNTS_SQL = CLASSIFIED_SQL + """
SELECT website, count(*) FILTER (WHERE status = 'new')::BIGINT AS new_listings,
       count(*) FILTER (WHERE status = 'updated')::BIGINT AS updated_prices
FROM classified GROUP BY ROLLUP (website)"""

DAILY_DIGEST_SQL = CLASSIFIED_SQL + """
SELECT observed_on AS run_date, 'Daily Car Price Report - ' || strftime(observed_on, '%Y-%m-%d') AS subject,
       count(*) FILTER (WHERE status = 'new')::BIGINT AS new_listings,
       count(*) FILTER (WHERE status = 'updated')::BIGINT AS updated_prices
FROM classified GROUP BY observed_on"""

LISTING_ALERTS_SQL = CLASSIFIED_SQL + """
SELECT seq, url, car_id, CASE WHEN status = 'new' THEN 'new_listing' ELSE 'price_drop' END AS alert,
       price, previous_price,
       CASE WHEN status = 'new' THEN NULL
            ELSE (previous_price - price) / previous_price * 100 END AS drop_percent
FROM classified WHERE status = 'new' OR (status = 'updated' AND price < previous_price)"""

LATE_SIGHTINGS_SQL = "WITH " + _LATE + """
SELECT seq, batch_date, min(url) AS url, 'late' AS reason FROM flagged WHERE is_late
GROUP BY seq, batch_date"""

OBSERVATION_INGEST_SQL = "WITH " + _LATE + """,
accepted AS (SELECT * FROM flagged WHERE NOT is_late), """ + _classified_sql("accepted") + """,
batch_of AS (SELECT DISTINCT seq, batch_date FROM accepted),
per_in AS (SELECT batch_date, count(DISTINCT seq)::BIGINT AS rows_in,
                  count(DISTINCT seq) FILTER (WHERE is_late)::BIGINT AS late_rows
           FROM flagged GROUP BY batch_date),
per_out AS (SELECT b.batch_date, count(*) FILTER (WHERE status = 'new')::BIGINT AS new_listings,
                   count(*) FILTER (WHERE status = 'updated')::BIGINT AS updated_prices,
                   max(c.seq) AS day_max
            FROM classified c JOIN batch_of b USING (seq) GROUP BY b.batch_date)
SELECT i.batch_date, i.rows_in, i.late_rows, coalesce(o.new_listings, 0)::BIGINT AS new_listings,
       coalesce(o.updated_prices, 0)::BIGINT AS updated_prices,
       max(o.day_max) OVER (ORDER BY i.batch_date) AS max_seq
FROM per_in i LEFT JOIN per_out o USING (batch_date)"""

LISTING_ACTIVITY_SQL = f"""WITH obs AS (SELECT DISTINCT {_OBS_COLS} FROM sightings),
seqd AS (SELECT *, lag(price) OVER (PARTITION BY url ORDER BY observed_on, seq) AS prev FROM obs)
SELECT url, min(observed_on) AS first_seen_on, max(observed_on) AS last_seen_on,
       count(*)::BIGINT AS sightings, count(DISTINCT observed_on)::BIGINT AS days_seen,
       arg_min(price, (observed_on, seq)) AS first_price, arg_max(price, (observed_on, seq)) AS last_price,
       count(*) FILTER (WHERE prev IS NOT NULL AND price <> prev)::BIGINT AS price_changes,
       min(price) AS min_price, max(price) AS max_price
FROM seqd GROUP BY url"""

TRACKED_SQL = "WITH " + _LATE + """,
accepted AS (SELECT * FROM flagged WHERE NOT is_late), """ + _classified_sql("accepted") + """,
t_listings AS (SELECT id, listing_id, website, title, make, model, year, mileage, location, url,
                      seller_type, features, first_seen FROM known_listings
               UNION ALL
               SELECT seq, listing_id, website, title, make, model, year, mileage, location, url,
                      seller_type, features, observed_on FROM classified WHERE status = 'new'),
t_prices AS (SELECT id, car_id, price, date FROM known_prices
             UNION ALL SELECT seq, car_id, price, observed_on FROM classified WHERE status <> 'unchanged'),
t_latest AS (SELECT car_id, arg_max(price, (date, id)) AS price FROM t_prices GROUP BY car_id),
t_current AS (SELECT l.*, t.price FROM t_listings l JOIN t_latest t ON l.id = t.car_id)"""

TRACKED_AVERAGE_PRICES_SQL = TRACKED_SQL + """
SELECT make, model, year, avg(price) AS avg_price, min(price) AS min_price,
       max(price) AS max_price, count(*)::BIGINT AS count
FROM t_current GROUP BY make, model, year
ORDER BY make NULLS FIRST, model NULLS FIRST, year NULLS FIRST"""

TRACKED_TOP_MAKES_SQL = TRACKED_SQL + """
SELECT make, count(*)::BIGINT AS count FROM t_listings
GROUP BY make ORDER BY count DESC, make NULLS FIRST LIMIT 10"""
