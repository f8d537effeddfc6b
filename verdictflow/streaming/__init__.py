"""Structured Streaming versions of the stateful flows."""
