"""Structured Streaming over the event log: ingestion and downstream monitors."""
