"""Structured Streaming jobs: the ingest and reports kept current as deliveries land."""
