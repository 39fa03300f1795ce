"""Whole jobs: named entry points and multi-layer pipelines."""
