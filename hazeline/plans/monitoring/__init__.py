"""Data quality monitoring: pre-training gates, alert levels, coverage, late arrivals and stuck sensors."""
