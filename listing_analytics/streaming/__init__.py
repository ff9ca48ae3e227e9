"""Structured Streaming jobs over arriving listing data."""
