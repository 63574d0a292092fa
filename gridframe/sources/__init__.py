"""Readers and writers for input tables, output tables and folders of individual files."""
