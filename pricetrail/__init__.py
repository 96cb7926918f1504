"""pricetrail: used-car marketplace price tracking as Spark jobs.

Landed result pages are split into listing cards, cards are normalised into
listing observations, observations are merged into a deduplicated catalogue
and a change-only price log, and the stored tables feed market analytics
(latest prices, recent changes, the largest drops, segment statistics,
trends, deals) and per-run summaries. Every step is a DataFrame function;
the ingest jobs also run as Structured Streaming queries.
"""

__all__ = ["schemas", "session"]
