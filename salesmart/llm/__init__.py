"""Preparing text for language-model training: dedup, mixing, packing, sharding, filtering."""
