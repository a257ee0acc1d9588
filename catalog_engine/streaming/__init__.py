"""Structured Streaming versions of the incremental catalog jobs."""
