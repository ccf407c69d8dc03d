"""Restartable Structured Streaming upserts of landed files."""
