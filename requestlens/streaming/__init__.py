"""Structured Streaming jobs over the request status feed."""
