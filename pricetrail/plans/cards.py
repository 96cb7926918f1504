"""Jobs over raw listing cards (``listing_cards``) and ``site_profiles``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.functions import (card_seq, make_of, model_of, parse_price,
                                  positional_location, positional_mileage,
                                  positional_year, resolve_url,
                                  scanned_location, scanned_year, utc_date)
from pricetrail.operators import cards as C
from pricetrail.sources import read_cards, read_profiles


def _clean(spark: SparkSession, root: str) -> DataFrame:
    return C.cleaned(C.distinct_cards(read_cards(spark, root)))


def _profiled(spark: SparkSession, root: str, rule: str | None = None) -> DataFrame:
    prof = read_profiles(spark, root).select(*C.PROFILE_COLUMNS)
    if rule is not None:
        prof = prof.where(F.col("detail_rule") == rule)
    return _clean(spark, root).join(prof, "website", "inner")


def clean_fields(spark: SparkSession, root: str) -> DataFrame:
    return _clean(spark, root).select(
        "seq", F.col("clean_listing_id").alias("listing_id"),
        F.col("clean_title").alias("title"),
        F.col("clean_price_text").alias("price_text"),
        F.col("clean_details").alias("details"))


def resolve_urls(spark: SparkSession, root: str) -> DataFrame:
    rows = _profiled(spark, root)
    return rows.select("seq", resolve_url(F.col("has_link"), F.col("href"),
                                          F.col("base_url"), F.col("url_rule")).alias("url"))


def parse_prices(spark: SparkSession, root: str) -> DataFrame:
    price = parse_price(F.col("clean_price_text"))
    return _clean(spark, root).select("seq", price.alias("price"),
                                      price.isNotNull().alias("price_ok"))


def positional_details(spark: SparkSession, root: str) -> DataFrame:
    d = F.col("clean_details")
    year, mileage = positional_year(d), positional_mileage(d)
    ok = year.isNotNull() & mileage.isNotNull()
    return _profiled(spark, root, "positional").select(
        "seq", F.when(ok, year).alias("year"), F.when(ok, mileage).alias("mileage"),
        positional_location(d).alias("location"), ok.alias("number_ok"))


def scanned_details(spark: SparkSession, root: str) -> DataFrame:
    d = F.col("clean_details")
    fetched_year = F.year(utc_date(F.col("fetched_at")))
    return _profiled(spark, root, "scanned").select(
        "seq", scanned_year(d, fetched_year).alias("year"),
        F.lit(0).cast("bigint").alias("mileage"), scanned_location(d).alias("location"))


def split_titles(spark: SparkSession, root: str) -> DataFrame:
    t = F.col("clean_title")
    return _clean(spark, root).select("seq", make_of(t).alias("make"),
                                      model_of(t).alias("model"))


def stamp_observations(spark: SparkSession, root: str) -> DataFrame:
    cards = C.distinct_cards(read_cards(spark, root))
    return cards.select(card_seq(F.col("page_id"), F.col("card_pos")).alias("seq"),
                        utc_date(F.col("fetched_at")).alias("observed_on"), "website",
                        F.lit("Unknown").alias("seller_type"), F.lit("").alias("features"))


def _normalized(spark: SparkSession, root: str) -> DataFrame:
    return C.normalize_cards(read_cards(spark, root), read_profiles(spark, root))


def card_rejects(spark: SparkSession, root: str) -> DataFrame:
    return C.rejected(_normalized(spark, root))


def cards_to_observations(spark: SparkSession, root: str) -> DataFrame:
    return C.accepted(_normalized(spark, root))


def misread_prices(spark: SparkSession, root: str) -> DataFrame:
    return C.misread_prices(read_cards(spark, root))


def reject_counts(spark: SparkSession, root: str) -> DataFrame:
    return C.reject_counts(card_rejects(spark, root))
