"""Structured Streaming jobs over the accounting feed."""
