"""Structured Streaming jobs over arriving report files."""
