"""Structured Streaming jobs over the order table and the status change feed."""
