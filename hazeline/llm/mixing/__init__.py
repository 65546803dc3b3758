"""Mixing sources to target weights."""
