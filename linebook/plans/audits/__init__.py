"""Data quality checks on stored tables."""
