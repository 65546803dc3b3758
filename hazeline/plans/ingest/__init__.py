"""Ingest landed payloads, messages and exports into stored readings."""
