"""Machine learning scores, segments and forecasts."""
