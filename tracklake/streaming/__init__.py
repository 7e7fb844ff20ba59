"""Structured Streaming forms of the failure jobs."""
