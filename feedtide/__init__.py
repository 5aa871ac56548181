"""Spark jobs for change detection over polled software project feeds."""

__version__ = "0.1.0"
