"""Approximate reports."""
