"""Call histories stored as one nested array per day."""
