"""Structured Streaming jobs: topic ingest, first-copy dedup and windowed Gold streams."""
