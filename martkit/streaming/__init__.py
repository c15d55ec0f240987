"""Structured Streaming versions of the load, mart and utilisation jobs."""
