"""Ingest landed responses and keep the stored snapshots up to date."""
