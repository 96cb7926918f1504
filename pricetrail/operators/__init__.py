"""DataFrame operators: extraction, normalisation, ingest and analytics."""
