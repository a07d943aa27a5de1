"""Structured Streaming jobs over the clinic feeds."""
