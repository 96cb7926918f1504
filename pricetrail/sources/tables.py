"""Parquet readers with declared schemas (no inference, no full scans).

Every reader takes the folder that holds the tables; a table is
``<root>/<name>.parquet`` (a file or a folder of files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pricetrail import schemas


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with a declared schema."""
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_profiles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "site_profiles", schemas.SITE_PROFILES)


def read_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fetched_pages", schemas.PAGES)


def read_cards(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "listing_cards", schemas.CARDS)


def read_sightings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sightings", schemas.SIGHTINGS)


def read_known_listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "known_listings", schemas.LISTINGS)


def read_known_prices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "known_prices", schemas.PRICE_HISTORY)
