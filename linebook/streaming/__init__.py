"""Structured Streaming jobs that incrementally update stored tables.

Call records can arrive weeks late and must all be counted, so a watermark cannot bound Spark's state store.
These jobs keep their state in the tables instead. Each micro-batch appends only its changes, together with
its batch ID, which makes writes idempotent when a batch is retried after a restart.
"""
