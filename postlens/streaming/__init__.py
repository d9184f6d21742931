"""Structured Streaming jobs over the raw line stream."""
