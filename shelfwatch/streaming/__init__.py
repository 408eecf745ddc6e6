"""Structured Streaming jobs over landing records."""
