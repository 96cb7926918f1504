"""Normalise raw listing cards into observations and quarantined rejects.

One projection applies every field rule of the card's site profile:
trimming, URL resolution, price parsing, the positional or scanned detail
rule, title splitting and stamping. A card is rejected with the first
reason that applies: ``missing_href``, ``missing_url``, ``bad_price``,
``bad_number``. Profiles are a handful of rows joined on ``website``; the
planner broadcasts them from their measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetrail.functions import (card_seq, make_of, model_of, parse_price,
                                  positional_location, positional_mileage,
                                  positional_year, resolve_url,
                                  scanned_location, scanned_year, strip_ws,
                                  utc_date)
from pricetrail.schemas import OBSERVATION_COLUMNS, REJECT_COLUMNS

PROFILE_COLUMNS = ["website", "base_url", "url_rule", "detail_rule"]


def distinct_cards(cards: DataFrame) -> DataFrame:
    """One row per card: rows equal in (page_id, card_pos) are copies."""
    return cards.dropDuplicates(["page_id", "card_pos"])


def cleaned(cards: DataFrame) -> DataFrame:
    """Add seq and the trimmed texts with extraction defaults."""
    return cards.select(
        "*",
        card_seq(F.col("page_id"), F.col("card_pos")).alias("seq"),
        F.coalesce(F.col("listing_id"), F.lit("")).alias("clean_listing_id"),
        F.coalesce(strip_ws(F.col("title")), F.lit("")).alias("clean_title"),
        F.coalesce(strip_ws(F.col("price_text")), F.lit("0")).alias("clean_price_text"),
        F.transform(F.col("details"), strip_ws).alias("clean_details"))


def normalize_cards(cards: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every rule applied to distinct cards of profiled sites.

    Returns the observation columns plus ``reason`` (NULL for accepted
    cards), ``price_ok`` and ``number_ok``.
    """
    prof = profiles.select(*PROFILE_COLUMNS)
    rows = cleaned(distinct_cards(cards)).join(prof, "website", "inner")
    details = F.col("clean_details")
    positional = F.col("detail_rule") == F.lit("positional")
    observed_on = utc_date(F.col("fetched_at"))
    pos_year, pos_mileage = positional_year(details), positional_mileage(details)
    number_ok = ~positional | (pos_year.isNotNull() & pos_mileage.isNotNull())
    url = resolve_url(F.col("has_link"), F.col("href"), F.col("base_url"), F.col("url_rule"))
    price = parse_price(F.col("clean_price_text"))
    norm = rows.select(
        "seq", observed_on.alias("observed_on"), "website",
        F.col("clean_listing_id").alias("listing_id"),
        F.col("clean_title").alias("title"),
        make_of(F.col("clean_title")).alias("make"),
        model_of(F.col("clean_title")).alias("model"),
        F.when(~number_ok, F.lit(None).cast("int"))
        .when(positional, pos_year)
        .otherwise(scanned_year(details, F.year(observed_on))).alias("year"),
        F.when(~number_ok, F.lit(None).cast("bigint"))
        .when(positional, pos_mileage)
        .otherwise(F.lit(0).cast("bigint")).alias("mileage"),
        F.when(positional, positional_location(details))
        .otherwise(scanned_location(details)).alias("location"),
        url.alias("url"),
        F.lit("Unknown").alias("seller_type"), F.lit("").alias("features"),
        price.alias("price"),
        price.isNotNull().alias("price_ok"), number_ok.alias("number_ok"),
        (F.col("has_link") & F.col("href").isNull()).alias("_no_href"))
    reason = (F.when(F.col("_no_href"), F.lit("missing_href"))
              .when(F.col("url") == F.lit(""), F.lit("missing_url"))
              .when(~F.col("price_ok"), F.lit("bad_price"))
              .when(~F.col("number_ok"), F.lit("bad_number")))
    return norm.withColumn("reason", reason).drop("_no_href")


def accepted(normalized: DataFrame) -> DataFrame:
    """Observations of the cards that pass every check."""
    return normalized.where(F.col("reason").isNull()).select(*OBSERVATION_COLUMNS)


def rejected(normalized: DataFrame) -> DataFrame:
    """Quarantined cards with their first failing reason."""
    return normalized.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def misread_prices(cards: DataFrame) -> DataFrame:
    """Cards whose price uses the dot as thousands mark ('$15.500').

    Extraction reads the dot as decimal mark, so it takes such a price far
    too low or, with several dots, rejects the card. Columns: seq, website,
    price_text, read_price (NULL if rejected), meant_price.
    """
    kept = F.regexp_replace("price_text", "[^0-9.,]", "")
    meant = F.replace(F.replace(kept, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    return (distinct_cards(cards).where(kept.rlike(r"^[1-9][0-9]{0,2}(\.[0-9]{3})+(,[0-9]{1,2})?$"))
            .select(card_seq(F.col("page_id"), F.col("card_pos")).alias("seq"), "website", "price_text",
                    parse_price(F.col("price_text")).alias("read_price"),
                    meant.cast("double").alias("meant_price")))


def reject_counts(rejects: DataFrame) -> DataFrame:
    """Rejected cards per website and reason."""
    return rejects.groupBy("website", "reason").agg(
        F.count_distinct("seq").alias("rejected"))
