"""Reports, estimates, network analysis and models over the raw call feed."""
