"""Continuous ingest and continuously updated aggregates over landing sales files."""
