"""Scheduled multi-step jobs: the end-to-end pipeline, incremental refreshes of stored results, and publishing."""
