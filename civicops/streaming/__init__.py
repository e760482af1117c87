"""Structured Streaming jobs: transit feed ingestion and reports kept current from event streams."""
