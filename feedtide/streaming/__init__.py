"""Structured Streaming versions of the jobs.

Each ``start_*`` function monitors a directory for new Parquet files. Each ``stream_*``
function replays a stored table through one of those queries and returns its output.
"""
