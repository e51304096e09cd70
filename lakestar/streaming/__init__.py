"""Structured Streaming jobs over landed increment files."""
