"""Audit, build and tear down the cloud stacks that the collectors run on."""
