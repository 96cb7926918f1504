"""The price index against a least-squares fit with one unknown per listing."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from pricetrail.operators.price_index import make_price_index
from pricetrail.sources import read_sightings

COLUMNS = "url string, observed_on date, seq long, make string, price double"


def brute_force(rows):
    """{(make, week): (base_week, index, listings)} by dense least squares."""
    first, last = {}, {}
    for url, day, seq, make, price in sorted(rows, key=lambda r: r[1:3]):
        first.setdefault(url, make)
        last[url, day - dt.timedelta(day.weekday())] = price
    makes = defaultdict(list)
    for (url, week), price in last.items():
        if price is not None and price > 0:
            makes[first[url]].append((url, week, np.log(price)))
    found = {}
    for make, priced in makes.items():
        urls, weeks = (sorted({p[i] for p in priced}) for i in (0, 1))
        priced_in = defaultdict(list)
        for url, week, _ in priced:
            priced_in[url].append(week)
        base, before = {w: w for w in weeks}, None
        while base != before:
            before = dict(base)
            for met in priced_in.values():
                base.update(dict.fromkeys(met, min(base[w] for w in met)))
        design = np.zeros((len(priced), len(urls) + len(weeks)))
        for i, (url, week, _) in enumerate(priced):
            design[i, urls.index(url)] = design[i, len(urls) + weeks.index(week)] = 1
        effects = np.linalg.lstsq(design, np.array([p[2] for p in priced]), rcond=None)[0][len(urls):]
        for week, effect in zip(weeks, effects):
            found[make, week] = (base[week], 100 * np.exp(effect - effects[weeks.index(base[week])]),
                                 sum(p[1] == week for p in priced))
    return found


def index_of(observations):
    return {(r.make, r.week_start): (r.base_week, r.price_index, r.listings)
            for r in make_price_index(observations).collect()}


def assert_same_index(got, want):
    assert got.keys() == want.keys()
    for key, (base, index, listings) in want.items():
        assert (got[key][0], got[key][2]) == (base, listings), key
        assert got[key][1] == pytest.approx(index, rel=1e-7), key


def test_equals_a_dense_fit(spark):
    """Random prices, some unknown, repeated rows, and weeks that no listing links."""
    rng = np.random.default_rng(5)
    rows = []
    for n in range(600):
        url, day = int(rng.integers(90)), int(rng.integers(0, 40))
        day += 70 * (url % 3 == 0) + 400 * (url % 7 == 0)
        price = [None, 0.0, float("nan")][n % 3] if n % 11 == 0 else float(rng.integers(2_000, 30_000))
        make = [None, "", "Kia", "KIA", "Fiat"][url % 5] if n % 9 else "Edited"
        rows.append((f"u{url}", dt.date(2024, 1, 3) + dt.timedelta(day), n, make, price))
    got = index_of(spark.createDataFrame(rows + rows[:50], COLUMNS))
    assert_same_index(got, brute_force(rows))
    dearer = [(*r[:4], r[4] and r[4] * 7) if r[0] == "u4" else r for r in rows]
    assert_same_index(index_of(spark.createDataFrame(dearer, COLUMNS)), got)
    assert index_of(spark.createDataFrame([], COLUMNS)) == {}


def test_equals_a_dense_fit_on_stored_sightings(spark, odd):
    observations = read_sightings(spark, odd).select("url", "observed_on", "seq", "make", "price")
    rows = [tuple(r) for r in observations.where("url is not null and observed_on is not null").collect()]
    assert_same_index(index_of(observations), brute_force(rows))
