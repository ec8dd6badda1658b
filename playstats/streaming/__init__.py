"""Structured Streaming jobs: continuous ingestion, and reports updated incrementally from a feed of listens."""
