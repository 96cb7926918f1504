"""The market report: summary counts, top makes and formatted top drops.

Each publication writes all three tables under a new version folder and
then adds a row that names it. Readers take the newest row, so they switch
from one complete report to the next and never see a mix or a gap.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetrail.operators.analytics import (format_drops, top_makes,
                                            top_price_drops, total_listings)
from pricetrail.operators.prices import repriced_listings

PUBLISHED = "version string, published_at long"


def report_summary(listings: DataFrame, history: DataFrame) -> DataFrame:
    """One row: total listings, repriced listings and the generation time."""
    none = F.lit(None).cast("bigint")
    total = total_listings(listings).select(
        "total_listings", none.alias("repriced_listings"))
    repriced = repriced_listings(history).select(
        none.alias("total_listings"), "repriced_listings")
    return (total.unionByName(repriced)
            .agg(F.max("total_listings").alias("total_listings"),
                 F.max("repriced_listings").alias("repriced_listings"))
            .select("total_listings", "repriced_listings",
                    F.current_timestamp().alias("generated_at")))


def publish_report(spark: SparkSession, listings: DataFrame, history: DataFrame,
                   root: str, k: int = 10) -> str:
    """Write the report tables under ``root`` and point readers at them.

    Returns the version written.
    """
    version = uuid.uuid4().hex
    base = f"{root.rstrip('/')}/versions/{version}"
    report_summary(listings, history).write.parquet(f"{base}/summary")
    top_makes(listings, k).write.parquet(f"{base}/top_makes")
    format_drops(top_price_drops(listings, history, k)).write.parquet(f"{base}/top_drops")
    (spark.createDataFrame([(version, time.time_ns())], PUBLISHED)
     .write.mode("append").parquet(f"{root.rstrip('/')}/published"))
    return version


def read_report(spark: SparkSession, root: str, table: str = "summary") -> DataFrame:
    """Read a table of the currently published report."""
    published = spark.read.schema(PUBLISHED).parquet(f"{root.rstrip('/')}/published")
    version = published.agg(F.max_by("version", "published_at")).first()[0]
    return spark.read.parquet(f"{root.rstrip('/')}/versions/{version}/{table}")
