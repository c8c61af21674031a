"""Structured Streaming jobs over export files that arrive over time."""
