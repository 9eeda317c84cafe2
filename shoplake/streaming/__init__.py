"""Incremental bronze ingestion from landing folders with Structured Streaming."""
