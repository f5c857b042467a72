"""Streaming queries that update tables incrementally."""
