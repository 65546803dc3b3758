"""Duplicate detection: exact duplicates, near duplicates, repeated passages and fingerprints."""
