"""Parquet tables that are updated incrementally across runs. Each supports one writer at a time."""
