"""Structured Streaming jobs: continuous ingest, issues, dedupe and load monitoring."""
