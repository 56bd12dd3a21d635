"""Structured Streaming pipelines: ingest, landing, live aggregates."""
