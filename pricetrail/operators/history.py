"""Keyed ingest: classify observations against stored state, derive the new
catalogue rows and the change-only price log.

An observation is ``new`` when its URL is not stored and it is the URL's
first observation (ordered by ``observed_on``, then ``seq``); otherwise it
is ``updated`` when its price differs exactly from the previous price (the
URL's preceding observation, or the stored latest price for its first one),
else ``unchanged``. Later sightings never edit a catalogue row.

The previous price comes from the skew-safe ordered lag in
:mod:`pricetrail.operators.sequence`; stored state is attached at the
summary level (one row per URL and range partition), so the hot URL never
meets a skewed join either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.operators.membership import maybe_in
from pricetrail.operators.prices import latest_prices
from pricetrail.operators.sequence import with_previous
from pricetrail.schemas import LISTING_COLUMNS, OBSERVATION_COLUMNS

ORDER = ["observed_on", "seq"]
KEYS = [*ORDER, "url", "price"]


def stored_state(listings: DataFrame | None, history: DataFrame | None,
                 observations: DataFrame) -> DataFrame | None:
    """Per stored URL that the observations may hold: its id and latest logged price."""
    if listings is None:
        return None
    ids = maybe_in(listings.select("url", F.col("id").alias("stored_id")), observations, "url")
    if history is None:
        return ids.withColumn("stored_price", F.lit(None).cast("double"))
    met = maybe_in(history, ids.select(F.col("stored_id").alias("car_id")), "car_id")
    latest = latest_prices(met).select(
        F.col("car_id").alias("stored_id"), F.col("price").alias("stored_price"))
    return ids.join(latest, "stored_id", "left")


def classify(observations: DataFrame, listings: DataFrame | None = None,
             history: DataFrame | None = None,
             tiebreak: Sequence[str] = (), carry: Sequence[str] = (),
             n_partitions: int | None = None,
             columns: Sequence[str] = OBSERVATION_COLUMNS) -> DataFrame:
    """Classify every observation against the stored catalogue and log.

    ``history`` needs to hold only the latest row of every listing's log.

    A URL's observations are ordered by ``observed_on``, ``seq`` and then
    the ``tiebreak`` columns; rows equal in ``seq`` and ``tiebreak`` are
    re-deliveries and count once. Returns the observation columns (and the
    tie-break columns) plus ``car_id`` (stored id, else the seq of the URL's
    first observation), ``status`` and ``previous_price`` (NULL for new
    listings). ``carry`` columns are passed through unchanged; with
    ``columns``, only those of the observation columns are shuffled and returned.
    """
    tiebreak = list(tiebreak)
    carry = [c for c in carry if c not in tiebreak]
    state = stored_state(listings, history, observations)
    obs = observations.select(*columns, *tiebreak, *carry)
    seqd = with_previous(obs, "url", ORDER + tiebreak, ["price"],
                         ["seq", *tiebreak], "seq", key_info=state,
                         n_partitions=n_partitions)
    if state is None:
        seqd = (seqd.withColumn("stored_id", F.lit(None).cast("bigint"))
                .withColumn("stored_price", F.lit(None).cast("double")))
    is_stored = F.col("stored_id").isNotNull()
    is_new = F.col("_first") & ~is_stored
    previous = (F.when(is_new, F.lit(None).cast("double"))
                .when(F.col("_first"), F.col("stored_price"))
                .otherwise(F.col("prev_price")))
    out = (seqd
           .withColumn("car_id", F.coalesce(F.col("stored_id"), F.col("_first_seq")))
           .withColumn("previous_price", previous)
           .withColumn("status", F.when(is_new, F.lit("new"))
                       .when(F.col("price") != F.col("previous_price"), F.lit("updated"))
                       .otherwise(F.lit("unchanged"))))
    return out.select(*columns, *tiebreak, *carry, "car_id",
                      "status", "previous_price")


def classification(classified: DataFrame) -> DataFrame:
    """The public classification columns."""
    return classified.select("seq", "url", "car_id", "status", "price",
                             "previous_price")


def new_listing_rows(classified: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Catalogue rows of new URLs: the attributes of their first sighting."""
    return (classified.where(F.col("status") == "new")
            .withColumn("id", F.col("seq"))
            .withColumn("first_seen", F.col("observed_on"))
            .select(*LISTING_COLUMNS, *extra))


def price_log_rows(classified: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Change-only price rows: first prices and every change."""
    return (classified.where(F.col("status") != "unchanged")
            .select(F.col("seq").alias("id"), "car_id", "price",
                    F.col("observed_on").alias("date"), *extra))


def new_listings(observations: DataFrame,
                 listings: DataFrame | None = None) -> DataFrame:
    """Insert each URL not in ``listings`` once, from its first sighting.

    First sightings need no order among the others, so they are a grouped
    minimum, which combines a hot URL's rows before the shuffle.
    """
    first = F.min_by(F.struct(*OBSERVATION_COLUMNS), F.struct(*ORDER)).alias("first")
    rows = observations.where(F.col("url").isNotNull()).groupBy("url").agg(first)
    if listings is not None:
        rows = rows.join(listings.select("url"), "url", "left_anti")
    return (rows.select("first.*").withColumnsRenamed({"seq": "id", "observed_on": "first_seen"})
            .select(*LISTING_COLUMNS))


def price_history_log(observations: DataFrame, listings: DataFrame | None = None,
                      history: DataFrame | None = None) -> DataFrame:
    """The change-only price rows these observations add to the store."""
    return price_log_rows(classify(observations, listings, history, columns=KEYS))


def run_counts(classified: DataFrame) -> DataFrame:
    """New and updated observations per website plus a total row (NULL)."""
    return (classified.rollup("website")
            .agg(F.count_if(F.col("status") == "new").alias("new_listings"),
                 F.count_if(F.col("status") == "updated").alias("updated_prices")))


def daily_digest(classified: DataFrame) -> DataFrame:
    """One digest row per observation date: subject line and both totals."""
    return (classified.groupBy(F.col("observed_on").alias("run_date"))
            .agg(F.count_if(F.col("status") == "new").alias("new_listings"),
                 F.count_if(F.col("status") == "updated").alias("updated_prices"))
            .select("run_date",
                    F.concat(F.lit("Daily Car Price Report - "),
                             F.date_format("run_date", "yyyy-MM-dd")).alias("subject"),
                    "new_listings", "updated_prices"))


def listing_alerts(classified: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One alert per new listing and per price drop.

    Columns: seq, url, car_id, alert, price, previous_price, drop_percent and
    the ``extra`` columns of the alert's own observation.
    """
    drop = (F.col("status") == "updated") & (F.col("price") < F.col("previous_price"))
    return (classified.where((F.col("status") == "new") | drop)
            .select("seq", "url", "car_id",
                    F.when(F.col("status") == "new", F.lit("new_listing"))
                    .otherwise(F.lit("price_drop")).alias("alert"),
                    "price", "previous_price",
                    F.when(F.col("status") == "new", F.lit(None).cast("double"))
                    .otherwise((F.col("previous_price") - F.col("price"))
                               / F.col("previous_price") * F.lit(100))
                    .alias("drop_percent"), *extra))
