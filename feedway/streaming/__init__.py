"""Structured Streaming jobs: landing, dedup, sync, outcomes and log monitoring."""
