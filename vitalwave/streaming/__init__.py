"""Structured Streaming versions of the minute features and zones."""
