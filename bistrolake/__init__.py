"""Ingest, curate, validate and search restaurant listings on Apache Spark."""

__version__ = "0.1.0"
