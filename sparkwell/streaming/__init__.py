"""Structured Streaming jobs over landed feed deliveries."""
