"""Scoring and forecasting models trained on the poll history."""
