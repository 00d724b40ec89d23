"""Structured Streaming jobs over arriving reviews and landing dump files."""
