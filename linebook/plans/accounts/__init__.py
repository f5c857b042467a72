"""Queries for billing, call history consolidation and data erasure."""
