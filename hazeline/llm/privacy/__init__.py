"""Pseudonymization: replacing PII and secrets with surrogate values."""
