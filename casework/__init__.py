"""Spark jobs that turn police, court and prison records into a warehouse, reports and models."""

__version__ = "0.1.0"
