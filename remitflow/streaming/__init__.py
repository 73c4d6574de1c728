"""Structured Streaming jobs that keep transfers and sender metrics current."""
