"""Reproducible synthetic shop datasets of any size for tests and demos."""
