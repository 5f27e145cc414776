"""Feedgauge: market-data coverage monitoring on Apache Spark."""

__version__ = "0.1.0"
