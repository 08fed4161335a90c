"""Structured Streaming jobs for live ingest and recommendations."""
