"""Exact reports on the call feed."""
