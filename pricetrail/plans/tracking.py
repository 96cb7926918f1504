"""The tracked store: stored catalogue and log after ingesting sightings.

``known_listings`` and ``known_prices`` are the base snapshot; every landed
sighting is ingested run by run (late rows rejected), and the analytics run
over the resulting tables. The store is written before it is queried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pricetrail.operators.history import (classify, new_listing_rows,
                                          price_log_rows)
from pricetrail.plans.ingest import ingest_observations
from pricetrail.plans.store import ListingStore
from pricetrail.session import ensure_checkpoint_dir


def build_tracked_store(spark: SparkSession, sightings: DataFrame,
                        known_listings: DataFrame, known_prices: DataFrame,
                        root: str) -> ListingStore:
    """Ingest all sightings on top of the known tables into ``root``."""
    store = ListingStore(spark, root, base_listings=known_listings,
                         base_prices=known_prices)
    ingest_observations(sightings, store)
    return store


def fresh_catalogue(observations: DataFrame, tiebreak: Sequence[str] = ()
                    ) -> tuple[DataFrame, DataFrame]:
    """Catalogue and change-only log built from observations alone.

    The classified rows are checkpointed once, so both tables come from
    one materialised classification.
    """
    classified = classify(observations, None, None, tiebreak=tiebreak)
    ensure_checkpoint_dir(classified.sparkSession)
    classified = classified.checkpoint(eager=True)
    return new_listing_rows(classified), price_log_rows(classified)
