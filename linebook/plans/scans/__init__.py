"""Lookups and scans of keyed tables."""
