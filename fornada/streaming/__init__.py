"""Structured Streaming jobs: file arrival, running aggregates and upserts."""
