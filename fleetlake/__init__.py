"""Data lake ingestion and delay analytics for vehicle tracking feeds, built on Apache Spark."""

__version__ = "0.1.0"
