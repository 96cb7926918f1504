"""Structured Streaming ingest of landed sightings and pages."""
