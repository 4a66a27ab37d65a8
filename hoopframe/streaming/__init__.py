"""Structured Streaming jobs over landed game pages."""
