"""Ingest, clean and analyse song plays with Apache Spark."""

__version__ = "0.1.0"
