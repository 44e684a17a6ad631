"""Readers and writers for Parquet inputs, CSV, JSON, the load store, and incrementally updated tables."""
