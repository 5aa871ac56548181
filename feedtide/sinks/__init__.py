"""Output sinks: Parquet tables, snapshot state and chat webhooks."""
