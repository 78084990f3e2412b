"""Tillhouse turns a marketplace's raw exports into a validated star schema on Spark."""

__version__ = "0.1.0"
