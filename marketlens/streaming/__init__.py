"""Structured Streaming jobs over order exports arriving as files."""
