"""Structured Streaming jobs: ingesting, scoring and clustering arriving records."""
