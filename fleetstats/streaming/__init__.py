"""Structured Streaming jobs: member ingest and continuously updated summaries."""
