"""Tables of the changes underlying the alerts, for use by downstream jobs."""
