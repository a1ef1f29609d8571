"""Spark jobs that load, clean and analyse airline on-time data."""

__version__ = "0.1.0"
