"""Call graph analysis."""
