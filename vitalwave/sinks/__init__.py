"""Sinks: the fact table, derived tables and report files."""
