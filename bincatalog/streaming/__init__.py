"""Structured Streaming jobs over arriving objects."""
