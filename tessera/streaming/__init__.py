"""Structured Streaming versions of the rental jobs."""
