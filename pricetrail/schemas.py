"""Declared schemas of every table the jobs read or write."""

from pyspark.sql import types as T

S, L, I, D, DT, TS, B = (T.StringType(), T.LongType(), T.IntegerType(),
                         T.DoubleType(), T.DateType(), T.TimestampType(),
                         T.BooleanType())


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SITE_PROFILES = _schema(
    ("website", S), ("card_selector", S), ("id_attribute", S),
    ("title_selector", S), ("link_selector", S), ("price_selector", S),
    ("details_selector", S), ("base_url", S), ("detail_rule", S),
    ("url_rule", S), ("max_pages", I))

PAGES = _schema(("page_id", L), ("website", S), ("page_no", I),
                ("fetched_at", TS), ("status", I), ("html", S))

CARDS = _schema(("page_id", L), ("card_pos", I), ("website", S),
                ("fetched_at", TS), ("listing_id", S), ("title", S),
                ("has_link", B), ("href", S), ("price_text", S),
                ("details", T.ArrayType(S)))

OBSERVATION_FIELDS = [
    ("seq", L), ("observed_on", DT), ("website", S), ("listing_id", S),
    ("title", S), ("make", S), ("model", S), ("year", I), ("mileage", L),
    ("location", S), ("url", S), ("seller_type", S), ("features", S),
    ("price", D)]
OBSERVATIONS = _schema(*OBSERVATION_FIELDS)
OBSERVATION_COLUMNS = [n for n, _ in OBSERVATION_FIELDS]

SIGHTINGS = _schema(*OBSERVATION_FIELDS, ("landed_at", TS))

LISTING_FIELDS = [
    ("id", L), ("listing_id", S), ("website", S), ("title", S), ("make", S),
    ("model", S), ("year", I), ("mileage", L), ("location", S), ("url", S),
    ("seller_type", S), ("features", S), ("first_seen", DT)]
LISTINGS = _schema(*LISTING_FIELDS)
LISTING_COLUMNS = [n for n, _ in LISTING_FIELDS]

PRICE_HISTORY = _schema(("id", L), ("car_id", L), ("price", D), ("date", DT))
PRICE_COLUMNS = ["id", "car_id", "price", "date"]

REJECTS = _schema(("seq", L), ("website", S), ("listing_id", S),
                  ("reason", S))
REJECT_COLUMNS = ["seq", "website", "listing_id", "reason"]

RUNS = _schema(("batch_id", L), ("batch_date", DT), ("rows_in", L),
               ("late_rows", L), ("new_listings", L), ("updated_prices", L),
               ("rejected_cards", L), ("max_seq", L))

ALERTS = _schema(("seq", L), ("url", S), ("car_id", L), ("alert", S),
                 ("price", D), ("previous_price", D), ("drop_percent", D))

# Tables held by a store, with their schemas. ``landed`` keeps the raw rows
# of each landing-day run, so a run can be redone when more of its rows land.
# ``latest`` keeps the last price row that a run logged for each listing.
STORE_TABLES = {"listings": LISTINGS, "price_history": PRICE_HISTORY, "latest": PRICE_HISTORY,
                "rejects": REJECTS, "landed": SIGHTINGS, "alerts": ALERTS}
