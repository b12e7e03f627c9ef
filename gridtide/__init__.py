"""Spark jobs for half-hourly electricity time series: forecasts, actuals and their revisions."""

__version__ = "0.1.0"
