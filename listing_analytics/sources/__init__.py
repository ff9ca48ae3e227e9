"""Readers and writers for listing data."""
