"""Whole jobs that chain ingest, validation, the star load and report publishing."""
