"""Structured Streaming ingestion: bar upserts, post ingestion, running daily sentiment."""
