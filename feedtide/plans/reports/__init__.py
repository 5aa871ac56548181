"""Reports on watched projects and collector health."""
