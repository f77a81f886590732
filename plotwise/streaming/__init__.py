"""Structured Streaming jobs over newly landed home records."""
