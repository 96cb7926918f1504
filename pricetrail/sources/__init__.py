"""Readers for landed pages, cards, sightings, profiles and stored tables."""

from pricetrail.sources.tables import (read_cards, read_known_listings,
                                       read_known_prices, read_pages,
                                       read_profiles, read_sightings,
                                       read_table)

__all__ = ["read_cards", "read_known_listings", "read_known_prices",
           "read_pages", "read_profiles", "read_sightings", "read_table"]
