"""Stored-catalogue jobs against their reference SQL on shared scales."""

import pytest

from pricetrail.plans import catalogue
from tests.oracle import assert_same_rows

CASES = [
    ("latest_prices", catalogue.LATEST_PRICES_SQL, False),
    ("daily_close_prices", catalogue.DAILY_CLOSE_PRICES_SQL, False),
    ("previous_prices", catalogue.PREVIOUS_PRICES_SQL, False),
    ("percent_change", catalogue.PERCENT_CHANGE_SQL, False),
    ("price_validity_ranges", catalogue.PRICE_VALIDITY_RANGES_SQL, False),
    ("repriced_listings", catalogue.REPRICED_LISTINGS_SQL, False),
    ("total_listings", catalogue.TOTAL_LISTINGS_SQL, False),
    ("current_listings", catalogue.CURRENT_LISTINGS_SQL, False),
    ("current_listings_filtered", catalogue.CURRENT_LISTINGS_FILTERED_SQL, False),
    ("average_prices", catalogue.AVERAGE_PRICES_SQL, True),
    ("average_prices_filtered", catalogue.AVERAGE_PRICES_FILTERED_SQL, True),
    ("top_makes", catalogue.TOP_MAKES_SQL, True),
    ("top_price_drops", catalogue.TOP_PRICE_DROPS_SQL, True),
    ("format_drops", catalogue.FORMAT_DROPS_SQL, True),
    ("price_changes", catalogue.PRICE_CHANGES_SQL, True),
    ("price_changes_all", catalogue.PRICE_CHANGES_ALL_SQL, True),
    ("find_deals", catalogue.FIND_DEALS_SQL, False),
    ("market_trend", catalogue.MARKET_TREND_SQL, False),
    ("depreciation_rates", catalogue.DEPRECIATION_RATES_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, scale, name, sql, ordered):
    root = request.getfixturevalue(scale)
    df = getattr(catalogue, name)(spark, root)
    assert_same_rows(df, sql, root, ordered=ordered)


def test_approx_median_within_rank_bound(spark, sf01):
    from tests.oracle import duckdb_frame
    got = catalogue.approx_segment_median_prices(spark, sf01).toPandas()
    prices = duckdb_frame(CURRENT_PRICES_SQL, sf01)
    groups = prices.groupby(["make", "model", "year"], dropna=False)
    assert len(got) == groups.ngroups
    for row in got.itertuples(index=False):
        values = sorted(groups.get_group((row.make, row.model, row.year))["price"])
        n = len(values)
        assert row.listings == n
        ranks = [i + 1 for i, v in enumerate(values) if v == row.median_price]
        assert ranks, (row, values)
        assert any(abs(r - n / 2) <= 0.01 * n + 1 for r in ranks)


CURRENT_PRICES_SQL = """
WITH latest AS (SELECT car_id, arg_max(price, (date, id)) AS price FROM known_prices GROUP BY car_id)
SELECT l.make, l.model, l.year, t.price FROM known_listings l JOIN latest t ON l.id = t.car_id
WHERE t.price > 0"""
