"""Composed jobs: store batches, ingest runs, reports and page pipelines."""
