"""Structured Streaming versions of the load, prepare, scoring and run-record jobs."""
