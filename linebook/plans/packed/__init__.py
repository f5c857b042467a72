"""Call histories stored as one binary cell per day."""
