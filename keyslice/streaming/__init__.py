"""Structured Streaming jobs that consume a collection's change feed."""
