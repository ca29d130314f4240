"""Tillhouse: build a validated star schema from a shop's CSV exports with Apache Spark."""

__version__ = "0.1.0"
