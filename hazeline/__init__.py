"""Spark jobs that ingest, summarise, monitor and forecast readings from a particulate matter sensor network."""

__version__ = "0.1.0"
