"""Structured Streaming landing jobs for claims and billing records."""
