"""Structured Streaming queries that incrementally update stored tables."""
