"""Shared utilities for the corpus operators: document column expressions, array helpers, staging tables and joins."""
