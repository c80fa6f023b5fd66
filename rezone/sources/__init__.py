"""Readers and writers for the input tables, raw files and stored results."""
