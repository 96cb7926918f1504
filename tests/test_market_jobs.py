"""All jobs over one small market whose results follow by hand."""

import datetime as dt

import pytest

from pricetrail import schemas
from pricetrail.plans import cards, catalogue, pages, sightings, streams
from pricetrail.session import fresh_dir
from pricetrail.sources import read_table

PAGE = 65536
RUEDAS, VITRINA = "https://www.ruedas.example", "https://www.vitrina.example"
PROFILES = [
    ("ruedas", "div.card", "id", "h2.t", "a.l", "span.p", "span.d", RUEDAS, "positional", "always_prefix", 3),
    ("vitrina", "li.card", "id", "h2.t", "a.l", "span.p", "span.d", VITRINA, "scanned", "prefix_unless_http", 3),
    ("motorlista", "article.ad", "id", "h3.t", "a.l", "b.p", "em.d", "https://motorlista.example", "positional",
     "prefix_unless_http", 3)]


def card(tag, ref, link, price, *details):
    found = "".join(f'<span class="d">{d}</span>' for d in details)
    return (f'<{tag} class="card" id="{ref}">{link}<h2 class="t"> Kia Rio </h2>'
            f'<span class="p">{price}</span>{found}</{tag}>')


def link(href):
    return f'<a class="l" href="{href}">see</a>'


# Made-up result pages for the test. The first one has a sound card and then,
# for each reason to skip a card, one that also fails all later checks.
OVERFLOW = "99999999999"
FIRST = "".join([
    card("div", "a1", link("/v/a1"), "$9,000", "2018", "80.000 km", "Quito"),
    card("div", "a2", '<a class="l">see</a>', "1.2.3", OVERFLOW),
    card("div", "a3", "", "1.2.3", OVERFLOW),
    card("div", "a4", link("/v/a4"), "$1.234.567", OVERFLOW),
    card("div", "a5", link("/v/a5"), "$5,000", OVERFLOW)])
SECOND = card("div", "a1", link("/v/a1"), "$8,500", "2018") + card("div", "k1", link("/v/k1"), "$7,000", "2018")
OTHER = (card("li", "x1", link("/x1"), "USD 12.000", "n/a", "2019", "Lima") + card("li", "x2", link(""), "$1", "2019"))
DAY, NEXT = dt.datetime(2024, 1, 5, 12), dt.datetime(2024, 1, 6, 12)
PAGES = [(1, "ruedas", 1, DAY, 200, FIRST), (1, "ruedas", 1, DAY, 200, FIRST), (2, "ruedas", 4, DAY, 200, FIRST),
         (3, "ruedas", 1, DAY, 503, ""), (4, "vitrina", 3, DAY, 200, OTHER), (5, "elsewhere", 1, DAY, 200, FIRST),
         (6, "ruedas", 2, NEXT, 200, SECOND), (7, "motorlista", 1, NEXT, 200, "")]
REJECTS = {(PAGE + 1, "ruedas", "a2", "missing_href"), (PAGE + 2, "ruedas", "a3", "missing_url"),
           (PAGE + 3, "ruedas", "a4", "bad_price"), (PAGE + 4, "ruedas", "a5", "bad_number"),
           (4 * PAGE + 1, "vitrina", "x2", "missing_url")}

K1 = f"{RUEDAS}/v/k1"
STORED = dt.date(2023, 12, 1)


def kia(number, url, day):
    return (number, "", "ruedas", "Kia Rio", "Kia", "Rio", 2018, 0, "", url, "Unknown", "", day)


# Two listings are stored. One of them and a new one, u1, are then sighted.
SEEN = [(100, 20, K1, 7500.0), (101, 27, "u1", 10000.0), (102, 28, "u1", 9000.0), (102, 28, "u1", 9000.0),
        (103, 29, "u1", 9000.0), (104, 30, "u1", 8100.0), (105, 30, K1, 6000.0)]


def sighting(seq, day, url, price):
    row = kia(seq, url, None)
    return (seq, dt.date(2024, 6, day), "ruedas", "", *row[3:12], price, dt.datetime(2024, 6, day, 12))


@pytest.fixture(scope="module")
def market(spark):
    root = fresh_dir(spark, "market")
    tables = {
        "site_profiles": (PROFILES, schemas.SITE_PROFILES), "fetched_pages": (PAGES, schemas.PAGES),
        "known_listings": ([kia(1, K1, STORED), kia(2, "k2", STORED)], schemas.LISTINGS),
        "known_prices": ([(1, 1, 7500.0, STORED), (2, 2, 9900.0, STORED)], schemas.PRICE_HISTORY),
        "sightings": ([sighting(*s) for s in SEEN], schemas.SIGHTINGS)}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    pages.extract_cards(spark, root).write.parquet(f"{root}/listing_cards.parquet")
    return root


def rows(df, *columns):
    found = [tuple(r) for r in (df.select(*columns) if columns else df).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_pages_are_kept_by_status_number_and_site(spark, market):
    assert rows(pages.scan_pages(spark, market), "page_id", "page_no") == {(1, 1), (4, 3), (6, 2), (7, 1)}
    assert rows(pages.fetch_status_counts(spark, market)) == {
        ("ruedas", DAY.date(), 200, 2), ("ruedas", DAY.date(), 503, 1), ("vitrina", DAY.date(), 200, 1),
        ("elsewhere", DAY.date(), 200, 1), ("ruedas", NEXT.date(), 200, 1), ("motorlista", NEXT.date(), 200, 1)}


def test_cards_are_rejected_for_their_first_reason(spark, market):
    assert rows(cards.card_rejects(spark, market)) == REJECTS
    assert rows(pages.page_card_rejects(spark, market)) == REJECTS
    assert rows(cards.reject_counts(spark, market)) == {(site, why, 1) for _, site, _, why in REJECTS}


def test_sound_cards_become_observations(spark, market):
    columns = ["seq", "observed_on", "make", "model", "year", "mileage", "location", "url", "price"]
    ruedas = {(PAGE, DAY.date(), "Kia", "Rio", 2018, 80000, "Quito", f"{RUEDAS}/v/a1", 9000.0),
              (6 * PAGE, NEXT.date(), "Kia", "Rio", 2018, 0, "", f"{RUEDAS}/v/a1", 8500.0),
              (6 * PAGE + 1, NEXT.date(), "Kia", "Rio", 2018, 0, "", K1, 7000.0)}
    vitrina = {(4 * PAGE, DAY.date(), "Kia", "Rio", 2019, 0, "Lima", f"{VITRINA}/x1", 12.0)}
    assert rows(pages.positional_listings(spark, market), *columns) == ruedas
    assert rows(pages.scanned_listings(spark, market), *columns) == vitrina
    assert rows(pages.custom_site_listings(spark, market), *columns) == set()
    assert rows(pages.all_site_observations(spark, market), *columns) == ruedas | vitrina
    assert rows(cards.cards_to_observations(spark, market), *columns) == ruedas | vitrina
    stamped = rows(cards.stamp_observations(spark, market))
    assert len(stamped) == 9 and (PAGE + 1, DAY.date(), "ruedas", "Unknown", "") in stamped


def test_misread_prices(spark, market):
    assert rows(cards.misread_prices(spark, market)) == {
        (PAGE + 3, "ruedas", "$1.234.567", None, 1234567.0), (4 * PAGE, "vitrina", "USD 12.000", 12.0, 12000.0)}


def test_page_runs(spark, market):
    assert rows(pages.daily_ingest_run(spark, market)) == {
        ("ruedas", 1, 2, 4), ("vitrina", 1, 0, 1), ("motorlista", 0, 0, 0), (None, 2, 2, 5)}
    assert rows(pages.rebuild_listings_from_pages(spark, market), "id", "url") == {
        (PAGE, f"{RUEDAS}/v/a1"), (6 * PAGE + 1, K1), (4 * PAGE, f"{VITRINA}/x1")}
    assert rows(streams.stream_page_ingest(spark, market), "id", "car_id", "price") == {
        (PAGE, PAGE, 9000.0), (6 * PAGE, PAGE, 8500.0), (6 * PAGE + 1, 1, 7000.0), (4 * PAGE, 4 * PAGE, 12.0)}


def test_alerts_of_streamed_sightings(spark, market):
    got = rows(streams.stream_listing_alerts(spark, market), "seq", "car_id", "alert", "drop_percent")
    assert got == {(101, 101, "new_listing", None), (102, 101, "price_drop", 10.0),
                   (104, 101, "price_drop", 10.0), (105, 1, "price_drop", 20.0)}


def test_reports(spark, market):
    columns = ["total_listings", "repriced_listings"]
    assert rows(catalogue.market_report(spark, market), *columns) == {(2, 0)}
    assert rows(sightings.tracked_market_report(spark, market), *columns) == {(3, 2)}


def test_price_moves_after_tracking(spark, market):
    changes = sightings.tracked_price_changes(spark, market).collect()
    assert [(r.url, r.price_change_percent) for r in changes] == [(K1, -20.0), ("u1", -10.0)]
    assert [r.url for r in sightings.tracked_top_price_drops(spark, market).collect()] == [K1, "u1"]
    assert rows(sightings.tracked_deals(spark, market), "url") == {(K1,)}
    trend = sightings.tracked_market_trend(spark, market).orderBy("week_start").collect()[-1]
    assert (trend.make, trend.week_start, trend.avg_price) == ("Kia", dt.date(2024, 6, 24), 8000.0)


def test_drop_streaks_and_supply(spark, market):
    june = lambda day: dt.date(2024, 6, day)
    assert rows(sightings.price_drop_streaks(spark, market)) == {
        (101, "u1", 2, 10000.0, 8100.0, 1900.0, 19.0, june(28), june(30)),
        (1, K1, 1, 7500.0, 6000.0, 1500.0, 20.0, june(30), june(30))}
    assert rows(sightings.segment_supply_trend(spark, market)) == {
        ("Kia", "Rio", june(17), 1, 7500.0, None, None), ("Kia", "Rio", june(24), 2, 7050.0, 100.0, -6.0)}
