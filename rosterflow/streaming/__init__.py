"""Structured Streaming versions of the association jobs."""
