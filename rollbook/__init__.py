"""Validate, update, version and report on a student registry with Spark."""

__version__ = "0.2.0"
