"""Models of calling behaviour. Features are computed with Spark aggregations, and models are fitted in MLlib or SQL."""
