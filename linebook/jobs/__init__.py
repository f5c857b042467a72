"""Batch jobs that read and write tables identified by name or path.

Sources are stored tables or plain Parquet; targets are stored tables. Every job is safe to interrupt and
rerun. Rejected input goes to one of the target's quarantine tables. The quarantine is written first, so it
is always present once the target is committed.
"""
