"""Sinks that write a collection as one folder per partition, then verify and maintain it."""
