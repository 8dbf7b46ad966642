"""Structured Streaming jobs over the screening extract."""
