"""Structured Streaming versions of the incremental metrics."""
