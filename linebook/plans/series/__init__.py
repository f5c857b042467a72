"""Call histories stored one row per call."""
