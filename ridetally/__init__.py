"""Ride-hailing trip analytics on Spark: monthly ingestion, cleaning, enrichment and reporting."""

__version__ = "0.1.0"
