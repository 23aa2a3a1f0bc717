"""Sketch-based approximate aggregations for tables too large for exact daily counts."""
