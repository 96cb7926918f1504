"""Field rules on hand-derived cases, including odd inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricetrail.functions import (format_money, format_percent, make_of,
                                  model_of, parse_price, positional_location,
                                  positional_mileage, positional_year,
                                  resolve_url, scanned_location, scanned_year,
                                  strip_ws)


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()["r"]


# Made-up price texts, detail lists, links and titles for the tests.
@pytest.mark.parametrize("text,price", [
    ("$15,500", 15500.0), ("$15.500", 15.5), ("15.500,50", 15.5005), ("-500", 500.0),
    ("15.", 15.0), ("Consultar", 0.0), ("Neg.", None), ("$1.234.567", None),
    ("USD 14100", 14100.0), ("$ 12.000", 12.0), ("０１２", 0.0), ("", 0.0), (".", None),
])
def test_parse_price(spark, text, price):
    assert one(spark, parse_price(F.col("t")), text, "t string") == price


@pytest.mark.parametrize("raw,clean", [
    ("  Kia Rio\t", "Kia Rio"), (" Kia　", "Kia"), ("\r\nA  B\n", "A  B"), ("", ""),
])
def test_strip_ws(spark, raw, clean):
    assert one(spark, strip_ws(F.col("t")), raw, "t string") == clean


DETAILS = [
    ([], (0, 0, ""), (0, 0, "")),
    (["2018"], (2018, 0, ""), (2018, 0, "2018")),
    (["1949", "1950", "Loja"], (1949, 1950, "Loja"), (1950, 0, "Loja")),
    (["2025", "n/a", "Quito", "Manual"], (2025, 0, "Quito"), (0, 0, "Manual")),
    (["Modelo 2018", "1.5 km"], (0, 15, ""), (0, 0, "1.5 km")),
    (["99999999999", "1"], (None, 1, ""), (0, 0, "1")),
    (["2020", "99999999999999999999 km"], (2020, None, ""), (2020, 0, "99999999999999999999 km")),
]


@pytest.mark.parametrize("details,positional,scanned", DETAILS)
def test_detail_rules(spark, details, positional, scanned):
    df = spark.createDataFrame([(details, dt.date(2024, 5, 1))], "d array<string>, f date")
    d = F.col("d")
    row = df.select(positional_year(d).alias("y"), positional_mileage(d).alias("m"),
                    positional_location(d).alias("l"),
                    scanned_year(d, F.year("f")).alias("sy"),
                    scanned_location(d).alias("sl")).first()
    assert (row.y, row.m, row.l) == positional
    assert (row.sy, 0, row.sl) == scanned


@pytest.mark.parametrize("has_link,href,always,url", [
    (True, "/a", True, "B/a"), (True, "https://example.com/a", True, "Bhttps://example.com/a"),
    (True, "//example.com/a", True, "B//example.com/a"), (True, "", True, "B"),
    (True, "/a", False, "B/a"), (True, "https://example.com/a", False, "https://example.com/a"),
    (True, "//example.com/a", False, "B//example.com/a"), (True, "", False, ""),
    (False, None, True, ""), (True, None, False, None),
])
def test_resolve_url(spark, has_link, href, always, url):
    df = spark.createDataFrame([(has_link, href)], "h boolean, r string")
    rule = F.lit("always_prefix" if always else "prefix_unless_http")
    got = df.select(resolve_url(F.col("h"), F.col("r"), F.lit("B"), rule).alias("u")).first()["u"]
    assert got == url


@pytest.mark.parametrize("title,make,model", [
    ("Chevrolet", "Chevrolet", ""), ("Land Rover Defender", "Land", "Rover Defender"),
    ("Kia  Rio", "Kia", " Rio"), ("", "", ""), ("Kia\tRio", "Kia\tRio", ""),
])
def test_split_titles(spark, title, make, model):
    df = spark.createDataFrame([(title,)], "t string")
    row = df.select(make_of(F.col("t")).alias("a"), model_of(F.col("t")).alias("b")).first()
    assert (row.a, row.b) == (make, model)


@pytest.mark.parametrize("value,money,percent", [
    (2.675, "2.68", "2.68%"), (0.125, "0.13", "0.13%"), (25900.0, "25900.00", "25900.00%"),
    (-10.0, "-10.00", "-10.00%"), (-9.090909, "-9.09", "-9.09%"),
])
def test_formats(spark, value, money, percent):
    df = spark.createDataFrame([(value,)], "v double")
    row = df.select(format_money(F.col("v")).alias("m"), format_percent(F.col("v")).alias("p")).first()
    assert (row.m, row.p) == (money, percent)
