"""Shared column expressions and join helpers."""
