"""Structured Streaming jobs over the request histories."""
