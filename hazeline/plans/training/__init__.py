"""Training sample generation, model fitting and comparison, and model versioning."""
