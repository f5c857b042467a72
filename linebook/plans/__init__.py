"""Predefined queries: functions of `(spark, data_dir)` that run a job or operator with typical parameters.

`data_dir` contains the datasets of `linebook.sources.datasets`. A query that writes output uses a new directory
in the shared workspace and returns the data read back from it. If a query's result can be expressed in SQL, that
SQL is stored alongside it in a file of the same name; see `linebook.plans.expected`.
"""
