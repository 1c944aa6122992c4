"""Validate, deduplicate, route and monitor transaction messages with Spark."""

__version__ = "0.1.0"
