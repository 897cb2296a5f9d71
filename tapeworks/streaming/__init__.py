"""Structured Streaming jobs: ingest, storage and live tables."""
