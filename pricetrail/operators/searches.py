"""Saved searches matched with alerts.

A search wants a make and model, at least its year and at most its price.
Comparing every search with every alert of its segment would grow with the
square of a popular segment. Instead, alerts are summed up by price for each
year that a search names, and a search reads the running sum at its price.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricetrail.operators.sequence import running_sums

SEGMENT = ["make", "model"]
COUNTS = ["new_listings", "price_drops", "cars"]


def saved_search_digest(searches: DataFrame, alerts: DataFrame) -> DataFrame:
    """One row per search that at least one alert of another car meets.

    ``searches`` has id, make, model, year and price; unknown years and prices
    (0) are no search. ``alerts`` has seq, url, car_id, alert, make, model, year
    and price; an unknown price meets none.

    Columns: search_id, new_listings, price_drops (matching alerts of each
    kind), cars (distinct ones), best_seq, best_url, best_price (the cheapest
    match, the least seq among equal prices).
    """
    wanted = searches.where((F.col("price") > 0) & (F.col("year") > 0)
                            & F.col("make").isNotNull() & F.col("model").isNotNull()).select(
        F.col("id").alias("search_id"), *SEGMENT, F.col("year").alias("from_year"), "price")
    from_years = wanted.select(*SEGMENT, "from_year").distinct()
    alerts = alerts.where(F.col("price") > 0)
    counts = [F.count_if(F.col("alert") == "new_listing").alias("new_listings"),
              F.count_if(F.col("alert") == "price_drop").alias("price_drops")]
    offer = F.min(F.struct("price", "seq", "url")).alias("offer")

    def for_years(rows: DataFrame) -> DataFrame:
        return rows.join(from_years, SEGMENT).where(F.col("year") >= F.col("from_year"))

    by_price = (for_years(alerts.groupBy(*SEGMENT, "year", "price").agg(*counts))
                .groupBy(*SEGMENT, "from_year", "price")
                .agg(*[F.sum(c).alias(c) for c in COUNTS[:2]]))
    # A car first meets a search at its lowest price, and counts once from there on.
    by_car = (for_years(alerts.groupBy(*SEGMENT, "year", "car_id").agg(offer))
              .groupBy(*SEGMENT, "from_year", "car_id").agg(F.min("offer").alias("offer")))
    steps = (by_price.withColumn("cars", F.lit(0)).unionByName(
        by_car.select(*SEGMENT, "from_year", "offer.price", F.lit(0).alias("new_listings"),
                      F.lit(0).alias("price_drops"), F.lit(1).alias("cars")))
        .unionByName(wanted, allowMissingColumns=True).fillna(0, COUNTS)
        .withColumn("is_search", F.col("search_id").isNotNull()))
    found = running_sums(steps, [*SEGMENT, "from_year"], ["price", "is_search"], COUNTS).where("is_search")

    own = (alerts.groupBy("car_id", *SEGMENT, "year", F.col("price").alias("own_price")).agg(*counts)
           .join(wanted.withColumn("car_id", F.col("search_id")), ["car_id", *SEGMENT])
           .where((F.col("year") >= F.col("from_year")) & (F.col("own_price") <= F.col("price")))
           .groupBy("search_id").agg(*[F.sum(c).alias(f"own_{c}") for c in COUNTS[:2]],
                                     F.lit(1).alias("own_cars")))
    others = [(F.col(f"sum_{c}") - F.coalesce(f"own_{c}", F.lit(0))).alias(c) for c in COUNTS]

    # The search's own car may be the cheapest, so the next one is kept too.
    cheapest = Window.partitionBy(*SEGMENT, "from_year").orderBy("offer")
    offers = (by_car.withColumn("place", F.row_number().over(cheapest)).where("place <= 2")
              .groupBy(*SEGMENT, "from_year").agg(
                  F.min_by("car_id", "place").alias("best_car"), F.min("offer").alias("first"),
                  F.max_by("offer", "place").alias("second")))
    best = F.when(F.col("best_car") == F.col("search_id"), F.col("second")).otherwise(F.col("first"))
    return (found.join(own, "search_id", "left").select("search_id", *SEGMENT, "from_year", *others)
            .where("cars > 0").join(offers, [*SEGMENT, "from_year"]).withColumn("best", best)
            .select("search_id", *COUNTS, F.col("best.seq").alias("best_seq"),
                    F.col("best.url").alias("best_url"), F.col("best.price").alias("best_price")))
