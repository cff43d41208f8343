"""Structured Streaming jobs over raw arrival records arriving as files."""
