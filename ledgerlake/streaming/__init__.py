"""Structured Streaming jobs over the drop-file lines."""
