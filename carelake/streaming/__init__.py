"""Structured Streaming ingest, stateful aggregates and alert sinks."""
