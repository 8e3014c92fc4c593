"""Spark jobs that turn daily snapshots of a property market into history, reports and models."""

__version__ = "0.1.0"
