"""Forecasting and evaluation of planned departures. All splits are chronological to prevent data leakage."""
