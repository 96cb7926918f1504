"""Jobs over a stored catalogue and price log, read from a folder.

Each job takes a session and the folder holding ``known_listings`` and
``known_prices`` and returns a DataFrame; parameters default to the values
the daily report uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricetrail.operators import analytics as A
from pricetrail.operators import model_names
from pricetrail.operators import prices as P
from pricetrail.plans.report import publish_report, read_report
from pricetrail.session import fresh_dir
from pricetrail.sources import read_known_listings, read_known_prices


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_known_listings(spark, root), read_known_prices(spark, root)


def latest_prices(spark: SparkSession, root: str) -> DataFrame:
    return P.latest_prices(read_known_prices(spark, root))


def daily_close_prices(spark: SparkSession, root: str) -> DataFrame:
    return P.daily_close_prices(read_known_prices(spark, root))


def previous_prices(spark: SparkSession, root: str) -> DataFrame:
    return P.previous_prices(read_known_prices(spark, root))


def percent_change(spark: SparkSession, root: str) -> DataFrame:
    return P.price_percent_changes(read_known_prices(spark, root))


def price_validity_ranges(spark: SparkSession, root: str) -> DataFrame:
    return P.price_validity_ranges(read_known_prices(spark, root))


def repriced_listings(spark: SparkSession, root: str) -> DataFrame:
    return P.repriced_listings(read_known_prices(spark, root))


def total_listings(spark: SparkSession, root: str) -> DataFrame:
    return A.total_listings(read_known_listings(spark, root))


def canonical_models(spark: SparkSession, root: str) -> DataFrame:
    return model_names.canonical_models(read_known_listings(spark, root))


def current_listings(spark: SparkSession, root: str, make: str | None = None,
                     model: str | None = None) -> DataFrame:
    return A.current_listings(*_tables(spark, root), make=make, model=model)


def current_listings_filtered(spark: SparkSession, root: str,
                              make: str = "Kessin", model: str = "Alba") -> DataFrame:
    return current_listings(spark, root, make, model)


def average_prices(spark: SparkSession, root: str, make: str | None = None,
                   model: str | None = None) -> DataFrame:
    return A.average_prices(current_listings(spark, root, make, model))


def average_prices_filtered(spark: SparkSession, root: str,
                            make: str = "Valdra", model: str | None = None) -> DataFrame:
    return average_prices(spark, root, make, model)


def top_makes(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return A.top_makes(read_known_listings(spark, root), k)


def top_price_drops(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return A.top_price_drops(*_tables(spark, root), k=k)


def format_drops(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return A.format_drops(top_price_drops(spark, root, k))


def price_changes(spark: SparkSession, root: str, as_of: str = "2023-12-31",
                  days: int | None = 1) -> DataFrame:
    return A.price_changes(*_tables(spark, root), as_of=as_of, days=days)


def price_changes_all(spark: SparkSession, root: str) -> DataFrame:
    return A.price_changes(*_tables(spark, root), as_of=None, days=None)


def find_deals(spark: SparkSession, root: str, discount: float = 0.1,
               min_count: int = 3) -> DataFrame:
    return A.find_deals(current_listings(spark, root), discount, min_count)


def approx_segment_median_prices(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_segment_median_prices(current_listings(spark, root))


def depreciation_rates(spark: SparkSession, root: str) -> DataFrame:
    """How well each make and model holds its price with age."""
    return A.depreciation_rates(current_listings(spark, root))


def market_trend(spark: SparkSession, root: str, as_of: str = "2023-12-31") -> DataFrame:
    return A.market_trend(*_tables(spark, root), as_of=as_of)


def market_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the report over the stored tables and return its summary."""
    out = out or fresh_dir(spark, "report")
    listings, history = _tables(spark, root)
    publish_report(spark, listings, history, out)
    return read_report(spark, out, "summary")


# Reference SQL (DuckDB dialect) over tables registered under their own
# names; tests compare each job with the statement of the same name.
_CLOSE = """close AS (SELECT car_id, date, arg_max(price, id) AS price, count(*) AS changes
                FROM known_prices GROUP BY car_id, date)"""
_PREV = _CLOSE + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY car_id ORDER BY date DESC) AS rn FROM close),
prev AS (SELECT c.car_id, c.price AS current_price, c.date AS "current_date",
                p.price AS previous_price, p.date AS previous_date
         FROM ranked c JOIN ranked p ON c.car_id = p.car_id AND c.rn = 1 AND p.rn = 2)"""
_CURRENT = """latest AS (SELECT car_id, arg_max(price, (date, id)) AS price, max(date) AS price_date
           FROM known_prices GROUP BY car_id),
current AS (SELECT l.*, t.price, t.price_date FROM known_listings l JOIN latest t ON l.id = t.car_id)"""

LATEST_PRICES_SQL = """
SELECT car_id, arg_max(price, (date, id)) AS price, max(date) AS date
FROM known_prices GROUP BY car_id"""

DAILY_CLOSE_PRICES_SQL = "WITH " + _CLOSE + """
SELECT car_id, date, price, changes::BIGINT AS changes FROM close"""

PREVIOUS_PRICES_SQL = "WITH " + _PREV + " SELECT * FROM prev"

PERCENT_CHANGE_SQL = "WITH " + _PREV + """
SELECT car_id, previous_price, current_price,
       (current_price - previous_price) / NULLIF(previous_price, 0) * 100 AS change_percent
FROM prev"""

PRICE_VALIDITY_RANGES_SQL = "WITH " + _CLOSE + """
SELECT car_id, date AS valid_from,
       lead(date) OVER (PARTITION BY car_id ORDER BY date) AS valid_to, price
FROM close"""

REPRICED_LISTINGS_SQL = """
SELECT count(*)::BIGINT AS repriced_listings
FROM (SELECT car_id FROM known_prices GROUP BY car_id HAVING count(*) > 1)"""

TOTAL_LISTINGS_SQL = "SELECT count(*)::BIGINT AS total_listings FROM known_listings"

CURRENT_LISTINGS_SQL = "WITH " + _CURRENT + " SELECT * FROM current"

CURRENT_LISTINGS_FILTERED_SQL = "WITH " + _CURRENT + """
SELECT * FROM current WHERE make = 'Kessin' AND model = 'Alba'"""

_AVERAGE = """
SELECT make, model, year, avg(price) AS avg_price, min(price) AS min_price,
       max(price) AS max_price, count(*)::BIGINT AS count
FROM current {where} GROUP BY make, model, year ORDER BY make, model, year"""

AVERAGE_PRICES_SQL = "WITH " + _CURRENT + _AVERAGE.format(where="")

AVERAGE_PRICES_FILTERED_SQL = "WITH " + _CURRENT + _AVERAGE.format(where="WHERE make = 'Valdra'")

TOP_MAKES_SQL = """
SELECT make, count(*)::BIGINT AS count FROM known_listings
GROUP BY make ORDER BY count DESC, make NULLS FIRST LIMIT 10"""

_DROPS = "WITH " + _PREV + """,
drops AS (
  SELECT l.make || ' ' || l.model || ' ' || CAST(l.year AS VARCHAR) AS car,
         p.previous_price AS old_price, p.current_price AS new_price,
         (p.current_price - p.previous_price) / NULLIF(p.previous_price, 0) * 100 AS change_percent,
         l.url
  FROM prev p JOIN known_listings l ON l.id = p.car_id
  WHERE p.current_price < p.previous_price
  ORDER BY change_percent, url LIMIT 10)"""

TOP_PRICE_DROPS_SQL = _DROPS + " SELECT * FROM drops"

# Two decimals, half away from zero on the shortest decimal form.
_TWO_DECIMALS = "printf('%.2f', round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 10)), 2))"

FORMAT_DROPS_SQL = _DROPS + f"""
SELECT car, {_TWO_DECIMALS.format(x='old_price')} AS old_price,
       {_TWO_DECIMALS.format(x='new_price')} AS new_price,
       {_TWO_DECIMALS.format(x='change_percent')} || '%' AS change_percent, url
FROM drops"""

_CHANGES = "WITH " + _PREV + """
SELECT l.id, l.title, l.make, l.model, l.year, l.url, p.current_price, p.previous_price,
       (p.current_price - p.previous_price) / NULLIF(p.previous_price, 0) * 100 AS price_change_percent
FROM prev p JOIN known_listings l ON l.id = p.car_id
WHERE p.current_price <> p.previous_price {window}
ORDER BY price_change_percent NULLS FIRST, url"""

PRICE_CHANGES_SQL = _CHANGES.format(
    window="AND DATE '2023-12-31' - p.\"current_date\" <= 1")

PRICE_CHANGES_ALL_SQL = _CHANGES.format(window="")

FIND_DEALS_SQL = "WITH " + _CURRENT + """,
priced AS (SELECT * FROM current WHERE price > 0),
groups AS (SELECT make, model, year, avg(price) AS group_avg_price, count(*)::BIGINT AS group_count
           FROM priced GROUP BY make, model, year HAVING count(*) >= 3)
SELECT c.id, c.url, c.make, c.model, c.year, c.price, g.group_avg_price, g.group_count,
       (g.group_avg_price - c.price) / g.group_avg_price * 100 AS discount_percent
FROM priced c JOIN groups g USING (make, model, year)
WHERE c.price <= 0.9 * g.group_avg_price"""

DEPRECIATION_RATES_SQL = "WITH " + _CURRENT + """
SELECT make, model, 100 * exp(-covar_pop(ln(price), year) / var_pop(year)) AS retained_percent,
       count(*)::BIGINT AS listings, min(year) AS oldest_year, max(year) AS newest_year
FROM current WHERE price > 0 AND year > 0 GROUP BY make, model HAVING count(DISTINCT year) > 1"""

CANONICAL_MODELS_SQL = r"""WITH RECURSIVE titles AS (
    SELECT id, list_filter(regexp_split_to_array(lower(coalesce(title, '')),
                           '[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'),
                           lambda w: w <> '') AS words FROM known_listings),
begun AS (SELECT words[:n] AS name, count(*) AS titles
          FROM titles, generate_series(1, len(words)) AS g(n) GROUP BY 1),
named AS (SELECT id, words, words[:1] AS name FROM titles
          UNION ALL
          SELECT n.id, n.words, n.words[:len(n.name) + 1]
          FROM named n JOIN begun b ON b.name = n.name
          JOIN begun l ON l.name = n.words[:len(n.name) + 1] AND len(n.words) > len(n.name)
          WHERE l.titles >= 5 AND 10 * l.titles >= b.titles),
longest AS (SELECT id, arg_max(array_to_string(name, ' '), len(name)) AS name FROM named GROUP BY id)
SELECT id, coalesce(name, '') AS name, count(*) OVER (PARTITION BY coalesce(name, '')) AS listings FROM longest"""

MARKET_TREND_SQL = "WITH " + _CLOSE + """,
bounds AS (SELECT date_trunc('week', min(date))::DATE AS w0,
                  date_trunc('week', DATE '2023-12-31')::DATE AS w1 FROM known_prices),
weeks AS (SELECT CAST(w AS DATE) AS week_start FROM bounds,
          generate_series(w0, w1, INTERVAL 7 DAY) AS g(w)),
in_force AS (
  SELECT w.week_start, c.car_id, arg_max(c.price, c.date) AS price
  FROM weeks w JOIN close c ON c.date <= w.week_start + 6 GROUP BY w.week_start, c.car_id),
per_make AS (
  SELECT l.make, f.week_start, avg(f.price) AS avg_price, count(*)::BIGINT AS listings
  FROM in_force f JOIN known_listings l ON l.id = f.car_id
  WHERE f.price > 0 AND l.make IS NOT NULL GROUP BY l.make, f.week_start)
SELECT a.make, a.week_start, a.week_start + 6 AS week_end, a.avg_price, a.listings,
       (a.avg_price - b.avg_price) / NULLIF(b.avg_price, 0) * 100 AS change_percent
FROM per_make a LEFT JOIN per_make b ON a.make = b.make AND b.week_start = a.week_start - 7"""


def fair_price_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted price per priced listing; ids divisible by 5 are held out
    of training so the fit can be evaluated on them."""
    from pyspark.sql import functions as F
    from pricetrail.operators.model import fair_prices
    return fair_prices(current_listings(spark, root), holdout=(F.col("id") % 5 == 0))


def learned_deals(spark: SparkSession, root: str, discount: float = 0.2) -> DataFrame:
    """Listings at least ``discount`` below the model's fair price."""
    from pricetrail.operators.model import fair_prices, learned_deals as deals
    current = current_listings(spark, root)
    return deals(current, fair_prices(current), discount)
